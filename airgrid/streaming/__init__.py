"""Structured Streaming jobs that keep tables and files up to date as rows arrive.

Supplier files can arrive days after their event time and must still be processed, so no job sets a watermark;
aggregation keeps state small instead. Every sink upserts by key, so replaying a micro-batch after a failure is
idempotent. Results do not depend on batch boundaries or arrival order.
"""
