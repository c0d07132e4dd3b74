"""Spark-native analytics for video-comment and live-chat sentiment.

The package turns landed API responses and a raw message topic into scored,
labelled and reported sentiment results, in batch and in Structured Streaming:

* ``sources``   -- declared-schema readers, page flattening, message decoding and
                   the result stores (append, upsert, quarantine).
* ``functions`` -- column expressions shared by batch and streaming jobs.
* ``operators`` -- DataFrame -> DataFrame building blocks: lexicon scoring, joins
                   of the ingest graph, reports, sketches, text features, models.
* ``plans``     -- whole jobs that read tables and write results.
* ``streaming`` -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
