"""Incremental jobs: ingest and running means as files land, first-wins merges.

Every streaming job keeps its progress in a checkpoint folder and writes each
micro-batch to a folder named after the batch id, replacing it if the batch
is replayed.  A stop at any point therefore resumes from the last committed
batch without losing or double-counting input.
"""
