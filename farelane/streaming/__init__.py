"""Run Structured Streaming jobs with checkpoints and idempotent sinks."""
