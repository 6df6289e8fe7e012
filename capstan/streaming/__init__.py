"""Structured Streaming jobs: incremental loading of landed pages and models kept current."""
