"""Ingest raw logs into event tables.

A *log* is uniquely identified by block number, block hash and log index, regardless of duplicate deliveries. It is
*listed* if it is an allowlisted event emitted by a watched contract at or after the contract's start block. A listed
log is *accepted* if its topics and data are well formed and its block is canonical.
"""
