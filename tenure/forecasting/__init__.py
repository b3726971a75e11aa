"""Predictive models for churn, declined charges and renewal volume."""
