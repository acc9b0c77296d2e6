"""Structured Streaming jobs over the landed session log and listing pages.

Every query keeps its progress in a checkpoint folder; restarting it with the same
folder resumes after the last committed micro-batch.  Sinks are idempotent by
micro-batch id, so a batch replayed after a crash changes nothing twice.
"""
