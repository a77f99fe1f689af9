"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads its feed with ``readStream`` from a folder where new files land, keeps its
progress in a checkpoint folder and can be stopped and restarted on that checkpoint without
losing or repeating output: stateless jobs write through the file sink (its commit log makes
each micro-batch exactly-once), stateful ones merge each micro-batch idempotently into a
keyed table from ``foreachBatch``.
"""
