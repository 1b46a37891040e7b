"""Composite pipelines: revision datasets with metadata, and the report."""
