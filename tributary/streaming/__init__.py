"""Checkpointed jobs: landing, fan-out, windowed aggregation, key state and topic pipelines."""
