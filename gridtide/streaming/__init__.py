"""Incremental versions of the jobs, driven by Structured Streaming.

Streams read arrival files (Parquet) from a landing folder in arrival order, keep their
progress in a checkpoint, and publish results that equal the batch jobs over everything read.
"""
