"""Models fitted to subscription history: churn, forecasts, clusters, customer value, anomalies."""
