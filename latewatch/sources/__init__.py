"""Data sources and sinks: schemas, CSV deliveries, stored tables and scratch storage."""
