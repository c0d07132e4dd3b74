"""Structured Streaming versions of the jobs.

Every query reads the topic (Kafka in a deployment, a folder of landed files
offline), keeps its own checkpoint, has a name, and writes each micro-batch
idempotently: results are appended keyed by seq, so a micro-batch delivered
again after a failure adds nothing.  The per-batch work is the batch code of
``commentpulse.operators`` run inside ``foreachBatch``.
"""
