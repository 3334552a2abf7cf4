"""Structured Streaming jobs: landed retraining files and scoring uploads as streams.

Each stream runs its work in ``foreachBatch``.  Everything a batch writes goes
to ``.../batch_id=<id>/`` and is overwritten on a replay, and state (files
seen, newest bar per ticker, retraining tails) is written the same way and
read only from earlier batches, so a restart after a failure neither skips
nor repeats a batch.
"""
