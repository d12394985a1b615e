"""Data quality: checks, the quarantine, and diagnostics for exports."""
