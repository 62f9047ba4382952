"""Structured Streaming jobs: continuous ingest, ping matching and trip matching.

Every job uses ``foreachBatch`` with writes that are idempotent per micro-batch
(a batch's output folder or partitions are overwritten, never appended), and
a checkpoint location, so a restart re-runs at most the interrupted batch and
neither loses nor repeats rows.
"""
