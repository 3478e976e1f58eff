"""Structured Streaming jobs that keep report figures current while extract
rows arrive.

Each job reads an extract folder as a file stream, keeps its running state in
Spark's state store and records progress in a checkpoint folder, so a
restarted job resumes where it stopped and counts every row exactly once.
Results are written by ``foreachBatch`` with an overwrite (or a per-batch
folder), which is idempotent when a batch is replayed after a failure.
"""
