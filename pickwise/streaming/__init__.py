"""Structured Streaming jobs: continuous ingestion and incrementally
maintained tables, restartable from their checkpoints."""
