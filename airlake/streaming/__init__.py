"""Readings topic: message encoding and decoding, publish, and the restartable ingest."""
