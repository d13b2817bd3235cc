"""Incremental intake with Structured Streaming file sources.

Both jobs read newly arrived files, process each micro-batch in
``foreachBatch`` and write per-batch output folders named by batch id, so
a batch replayed after a failure overwrites its own output instead of
adding to it.  Progress lives in the stream checkpoint; a restart resumes
with the next unprocessed file.
"""
