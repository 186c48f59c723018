"""Structured Streaming jobs that incrementally maintain result tables.

After each micro-batch, a result matches the batch view of the events processed so far, regardless of arrival
order. Aggregates, deduplication keys and buffered join rows are held in Spark's state store. Signal, balances
and allocations are cumulative, so no job uses a watermark and late rows are never dropped. Each job stores its
checkpoints and tables in one folder and resumes from it on restart.
"""
