"""Readers for tables, text, JSON, catalog, JDBC and Kafka sources."""
