"""The core models, from raw subscriptions to the monthly ARR fact table and its reports."""
