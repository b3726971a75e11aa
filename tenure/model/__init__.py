"""Declarative domain model: events, statuses, tables and log lines."""
