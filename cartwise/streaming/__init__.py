"""Structured Streaming versions of the ingest, counting and recommendation jobs.

Every stream follows one pattern. Baskets are de-duplicated across
micro-batches by keyed streaming state (a redelivered basket is dropped
however late it arrives), and each micro-batch's contribution is computed
with ordinary batch operators inside ``foreachBatch`` and written to a log
partitioned by epoch. Writing an epoch overwrites only that epoch's folder,
so a batch replayed after a restart replaces its own output instead of
duplicating it. The current result is the log folded by key: summed for
counts, latest version for upserts. The stream's checkpoint lives next to
the log, under the shared folder of ``spark.checkpoint.dir``.
"""
