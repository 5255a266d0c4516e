"""Structured Streaming jobs: the tick-table stream, live aggregates kept by
upsert, and snapshot publishers. Every query checkpoints under a folder
derived from one root, so a restart resumes where it stopped."""
