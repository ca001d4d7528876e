"""Persistence for output tables, documents and intermediate tables on shared storage."""
