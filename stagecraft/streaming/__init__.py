"""Structured Streaming jobs: exactly-once consumption of new files and
change logs, with restart from a checkpoint."""
