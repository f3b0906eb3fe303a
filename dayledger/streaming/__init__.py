"""Structured Streaming jobs: curate raw files as they land and keep daily state current."""

__all__ = [
]
