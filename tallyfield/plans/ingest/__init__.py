"""Ingestion of yearly CSV deliveries into typed staging tables, and column profiling."""
