"""Structured Streaming versions of the jobs: text counts, station means,
readings ingestion and ensemble prediction over files as they arrive.

Every stream writes through ``foreachBatch`` into tables whose rows are
keyed by the micro-batch id, written with dynamic partition overwrite.  A
batch replayed after a failure overwrites its own partition instead of
adding to it, so together with the checkpointed source offsets each input
row counts exactly once however the stream is stopped and restarted.
"""
