"""Read-only warehouse queries: views, support lookups, revenue, churn and timelines."""
