"""Structured Streaming jobs: topics to bronze, bronze to silver, silver to gold.

Bronze uses the file sink, whose commit log makes appends exactly-once across
restarts.  Silver and gold use ``foreachBatch``: each micro-batch writes its
own ``batch_id`` partitions with overwrite, so a retried batch replaces its
earlier attempt instead of adding to it, and the checkpoint makes a restarted
query resume after the last committed batch.
"""
