"""DataFrame-to-DataFrame operators of the lakehouse.

Each function takes and returns DataFrames and runs no action of its own
(except where a function's docstring says it cuts lineage), so the same code
serves whole tables in batch jobs and micro-batches in streams.
"""
