"""Build size-limited samples of labelled texts for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, lit, pmod, xxhash64

from carrel.llm.corpus import null_to_empty
from carrel.storage.scratch import materialize

_MAX_EPOCHS = 40
_CALIBRATION_FOLDS = 5


class Sample(NamedTuple):
    """Full UTF-8 texts and their 0/1 labels, in a deterministic order based only on content."""

    texts: list[bytes]
    labels: np.ndarray

    def draws(self, epochs: int, min_examples: int) -> int:
        """Return the number of examples to train on. Small samples get extra epochs, up to a cap."""
        return max(
            epochs * len(self.texts), min(min_examples, _MAX_EPOCHS * len(self.texts))
        )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` by the CRC-32 of its string form; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` for each id labelled 0 or 1. Conflicting labels resolve to 1."""
    label = col(label_col).cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def split_labels(
    labels: DataFrame, label_col: str, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split labels ``(doc_id, <label_col>)`` into training and calibration sets.

    One id in five is held out so that calibration data remains even if all labels fit the sample.
    """
    valid_labels = get_valid_labels(labels, label_col)
    is_holdout = (
        pmod(F.hash(col("doc_id").cast("bigint")), lit(_CALIBRATION_FOLDS)) == 0
    )
    training = materialize(_sample_labels(valid_labels.filter(~is_holdout), max_rows))
    calibration = valid_labels.join(broadcast(training), "doc_id", "left_anti")
    return training.toDF("doc_id", label_col), calibration.toDF("doc_id", label_col)


def draw_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a reproducible random sample of documents with labels from :func:`get_valid_labels`.

    Each class gets half of ``max_rows`` and ``max_bytes`` so the minority class is well represented.
    Texts are never truncated, and identical ``(text, label)`` pairs are deduplicated.
    """
    candidates = materialize(
        documents.select("doc_id", null_to_empty().cast("binary").alias("text"))
        .filter(length("text") <= max_bytes // 2)
        .join(broadcast(_sample_labels(labels, max_rows)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("bytes", length("text"))
    )
    remaining_bytes = [max_bytes // 2] * 2
    selected_ids = []
    for _, doc_id, label, size in sorted(
        candidates.select(*_sampling_order(), "label", "bytes").collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    ids_df = candidates.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    rows = (
        candidates.join(broadcast(ids_df), "doc_id").select("text", "label").collect()
    )
    examples = sorted({(bytes(text), label) for text, label in rows})
    return Sample(
        [text for text, _ in examples], np.array([label for _, label in examples], int)
    )


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    negative, positive = (
        labels.filter(col("label") == label)
        .orderBy(*_sampling_order())
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    return negative.union(positive)


def _sampling_order() -> list[Column]:
    return [xxhash64("doc_id"), col("doc_id")]
