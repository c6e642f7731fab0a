"""Detect toxic documents with a convolutional classifier and per-language thresholds."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
)

from carrel.llm.batches import map_text_batches
from carrel.llm.corpus import null_to_empty
from carrel.llm.text_cnn import CnnSettings, TextCnn
from carrel.llm.training import draw_sample, split_labels, get_valid_labels
from carrel.operators.joins import lookup
from carrel.operators.sieve import sift
from carrel.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 10_000

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = 32 * 2**20,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train a classifier on documents ``(doc_id, text)`` and labels ``(doc_id, toxic)``.

    Training uses a sample of full texts capped at ``max_rows`` and ``max_bytes``, with half of each
    limit per class. Null labels and ids are ignored. With no labels, every text scores 0.5.
    """
    sample = draw_sample(
        documents, get_valid_labels(labels, "toxic"), max_rows, max_bytes
    )
    return TextCnn.fit(sample, settings)


def toxicity_score(model: TextCnn, text: Column | str = "text") -> Column:
    """Return the probability that the full text is toxic. All texts with no words score the same."""
    return map_text_batches(lambda texts: pa.array(model.scores(texts)), "double", text)


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return ``(doc_id, lang, score, threshold, rejected)`` for each ``(doc_id, text, lang)`` row.

    The score depends only on the text. A row is rejected if its score is at or above its language's
    threshold; a null language is treated as ``""``. Duplicate rows and rows with a null id are
    classified like any other, and texts are never truncated.

    If no model is given, one is trained on a subset of the labels. Thresholds are calibrated on the
    held-out labels, because the network is overconfident on its training data. If a model is given,
    all labels are used for calibration, so none should have been used to train it.
    """
    predictions = _with_toxicity_predictions(documents, labels, model)
    return predictions.select("row.doc_id", "lang", "score", "threshold", "rejected")


def drop_toxic(
    documents: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Drop the documents that :func:`classify_toxicity` rejects, using a map-side filter."""
    return (
        _with_toxicity_predictions(documents, labels, model)
        .filter(~col("rejected"))
        .select("row.*")
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_per_class: int = 10
) -> DataFrame:
    """Return ``(lang, threshold)`` maximizing F1 over all labelled ``(doc_id, lang, score)`` rows.

    Ties go to the threshold closest to the default. Languages with fewer than ``min_per_class``
    toxic or clean examples are omitted. Scores are binned first, which reduces each language to
    at most about a hundred rows regardless of its document count.
    """
    histogram = (
        scored.select(
            "doc_id", "lang", floor(col("score") * _THRESHOLD_STEPS).alias("step")
        )
        .join(get_valid_labels(labels, "toxic"), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("label").alias("toxic"), count("*").alias("rows"))
    )
    lang_window = Window.partitionBy("lang")
    descending_window = lang_window.orderBy(desc("step"))
    total_toxic, total_rows = (
        F.sum(column).over(lang_window) for column in ("toxic", "rows")
    )
    true_positives, predicted_positives = (
        F.sum(column).over(descending_window) for column in ("toxic", "rows")
    )
    # All thresholds above the next lower non-empty bin, up to this bin, reject the same rows.
    min_step = lead("step", default=0).over(descending_window) + 1
    default_step = lit(round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
    candidates = histogram.select(
        "lang",
        least("step", greatest(min_step, default_step)).alias("step"),
        (2 * true_positives / (total_toxic + predicted_positives)).alias("f1"),
        least(total_toxic, total_rows - total_toxic).alias("examples"),
    )
    ranking_key = struct("f1", -F.abs(col("step") - default_step), "step")
    return (
        candidates.filter((col("examples") >= min_per_class) & (col("step") > 0))
        .groupBy("lang")
        .agg((max_by("step", ranking_key) / _THRESHOLD_STEPS).alias("threshold"))
    )


def _with_toxicity_predictions(
    documents: DataFrame, labels: DataFrame, model: TextCnn | None
) -> DataFrame:
    """Calibrate thresholds on the labelled rows, then score and classify all rows in one pass."""
    if model is None:
        training_labels, labels = split_labels(labels, "toxic", MAX_TRAINING_ROWS)
        model = fit_toxicity(documents, training_labels)
        labels = materialize(labels)
    score = toxicity_score(model, "row.text")
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    rows = documents.select(
        struct("*").alias("row"), doc_id, null_to_empty("lang").alias("lang")
    )
    labelled = sift(rows, labels.select(doc_id), "labelled").filter("labelled")
    thresholds = materialize(
        calibrate_thresholds(labelled.withColumn("score", score), labels)
    )
    return (
        lookup(rows, thresholds, "lang")
        .fillna(DEFAULT_THRESHOLD, ["threshold"])
        .withColumn("score", score)
        .withColumn("rejected", col("score") >= col("threshold"))
    )
