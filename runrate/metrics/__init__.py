"""Revenue metrics that transform staged subscriptions into reports."""
