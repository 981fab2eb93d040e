"""Structured Streaming jobs: keep the run tables and status counts current as records
land, restartable from a checkpoint."""
