"""Structured Streaming jobs: status ingest, sliding-window leaderboards,
micro-batch previews and running page-view totals.

Every job keeps its progress and state in a checkpoint location and writes
through ``foreachBatch`` in an idempotent way (each batch overwrites only
what that batch id owns), so a restart after a failure neither loses nor
repeats output.
"""
