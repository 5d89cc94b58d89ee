"""Structured Streaming versions of the incremental jobs.

Order lines and catalogue exports arrive as files in a landing folder,
either directly or in ``key=value`` subfolders (for example
``arrival_day=2024-05-01``); the file source does not look into other
subfolders. Each
job reads the folder with ``readStream``, keeps its progress in a checkpoint
folder and writes to a sink folder, so a stopped job resumes where it left
off. Sinks that hold per-batch results are partitioned by ``batch_id`` and
written with dynamic partition overwrite: a batch replayed after a failure
replaces its own earlier output instead of adding to it.
"""
