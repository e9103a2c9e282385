"""Batch jobs for warehouse loading, CRM sync and enrichment, and maintenance of both systems."""
