"""Incremental ingestion with Structured Streaming.

Every stream writes each micro-batch into its own ``batch_id=<n>`` folder, replacing it
if the batch is replayed after a failure, and keeps its progress in a checkpoint folder;
so a restart neither loses nor repeats a batch.
"""
