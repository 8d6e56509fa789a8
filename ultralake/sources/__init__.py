"""Data sources and sinks: landing folders, input tables, the warehouse and scratch storage."""
