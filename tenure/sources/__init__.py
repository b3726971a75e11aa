"""Data sources and sinks: exports, the table store, topics, the data lake and connectors."""
