"""Incremental (Structured Streaming) versions of running statistics fed by
progress records and evaluations as they arrive."""
