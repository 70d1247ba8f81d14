"""Structured Streaming versions of the running aggregates (see :mod:`plover.streaming.jobs`)."""
