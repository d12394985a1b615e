"""Multi-step jobs that keep stored tables up to date. All are safe to interrupt and rerun."""
