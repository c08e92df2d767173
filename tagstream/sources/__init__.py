"""Data sources and sinks: tables, JSON datasets, topics and scratch storage."""
