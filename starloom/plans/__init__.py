"""Warehouse jobs: staging, history, dimensions, calendar, facts, marts,
reports, monitoring, lineage analytics and data tests."""
