"""Lending analytics for library networks, built on Apache Spark.

Every report and job is a function ``(spark, source, *, options) -> DataFrame``, where ``source``
is a directory of Parquet tables or a :class:`Library`.
"""

from carrel.sources.library import Library
from carrel.sources.schemas import SchemaError
from carrel.storage.reading import read_stored, stored_folders

__all__ = ["Library", "SchemaError", "read_stored", "stored_folders"]
