"""Readers and writers: listing tables, CSV snapshots, versioned splits, run log."""
