"""Structured Streaming forms of the jobs.

Each job reads a landing folder of Parquet files as a stream (declared
schema), keeps its state in a checkpoint folder and writes either with an
exactly-once file sink (append) or through ``foreachBatch`` keyed writes that
are idempotent when a batch is replayed after a failure.
"""
