"""Structured Streaming jobs that keep keyed tables current as inputs arrive.

A stateful aggregation holds the current value of every key (the state
survives restarts through the query's checkpoint).  Each micro-batch's
changed keys are written by :func:`upsert_sink` into the table folder as
the batch's own partition; replaying a batch after a failure overwrites
that partition, so no row is lost or doubled.  Readers see the table
through :func:`read_upserted`, which keeps each key's latest version.
"""
