"""Structured Streaming versions of the ingest and the two marts.

Each job reads its input as a file stream, handles every micro-batch with
``foreachBatch`` and keeps progress in a checkpoint under the shared folder. Batch
handlers are idempotent per batch id (a replayed batch rewrites the same output), so a
restart from the checkpoint neither loses nor double counts rows.
"""
