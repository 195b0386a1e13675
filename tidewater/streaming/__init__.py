"""Streaming and incremental ingest: monthly means, pairing, quarantine and audit."""
