"""Streaming jobs that update tables incrementally as loan or change log files arrive.

Each job reads ``<source>/<table>.parquet`` as a stream and writes its tables and checkpoint to
``output``. By default it processes all available input and returns the current result, so it can
be scheduled; with an ``interval`` such as ``"1 minute"`` it runs until stopped. When restarted
with the same ``output``, it resumes from its checkpoint.

Loans can arrive months late and duplicate changes weeks apart, so no job sets a watermark: results
are independent of arrival order, batch boundaries and restarts. State therefore grows with the
number of keys, and is kept on disk in RocksDB.
"""
