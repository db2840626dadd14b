"""Structured Streaming jobs.

Each job reads deliveries with ``spark.readStream`` and applies every
micro-batch with ``foreachBatch`` to tables in the shared folder. Progress is
kept in the query's checkpoint location, so a restarted job resumes after the
last committed batch; every batch write is idempotent (keyed by the batch id
or an upsert), so a batch replayed after a failure changes nothing twice.
Late and revised data are never dropped: state lives in tables, not in a
watermark-bounded operator.
"""
