"""Readers for data from external services: CSV downloads, the post sheet and JSON responses."""
