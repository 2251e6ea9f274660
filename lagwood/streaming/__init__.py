"""Structured Streaming jobs. Each returns a writer to pass to :func:`runtime.start`."""
