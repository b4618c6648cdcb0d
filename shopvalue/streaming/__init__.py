"""Incremental versions of the main tables over Structured Streaming.

Each job reads a table as a file stream, keeps its progress in a checkpoint and
upserts the rows a micro-batch changes into a keyed table (see
:mod:`shopvalue.streaming.ledger`).  Stopping and restarting a job resumes from
the checkpoint; a micro-batch that is replayed after a failure rewrites exactly
its own output, so no row is lost or applied twice.
"""
