"""Data sources and sinks: tables, CSV exports, message topics and scratch storage."""
