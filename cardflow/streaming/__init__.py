"""Structured Streaming forms of the jobs: stateful fraud detection, watermarked
window counts, upsert tables, and topic / file ingest with checkpoints."""
