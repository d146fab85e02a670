"""Structured Streaming loaders: staging from arriving extract batches and
hourly job usage from the job log, all restartable from a checkpoint."""
