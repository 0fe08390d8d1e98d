"""Composite jobs: Silver, Gold and the whole medallion flow."""
