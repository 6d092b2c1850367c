"""Streaming versions of the batch jobs. Each resumes from its checkpoint and never drops late-arriving rows."""
