"""Restartable Structured Streaming jobs.

Every job reads a file stream, does its work per micro-batch in
``foreachBatch`` with the same DataFrame operators as the batch jobs, and
writes each micro-batch into its own ``batch_id=<n>`` partition with
overwrite. A micro-batch replayed after a failure therefore replaces its own
earlier output instead of adding to it, and the checkpoint makes a restarted
query resume where it stopped.
"""

from cadenza.streaming.common import read_batches, stream_source

__all__ = ["read_batches", "stream_source"]
