"""Data tests for the raw feeds, the staging models and the fact table."""
