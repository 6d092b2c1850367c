"""Status history derived from nightly reservation snapshots, and audits of what the snapshots miss."""
