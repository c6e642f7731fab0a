"""Text quality classification with supervised subword embeddings."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from carrel.llm.batches import map_text_batches
from carrel.llm.subword_model import SubwordModel, SubwordSettings
from carrel.llm.training import draw_sample, get_valid_labels


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4000,
    max_bytes: int = 16 * 2**20,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Train a quality classifier on documents ``(doc_id, text)`` and labels ``(doc_id, quality)``.

    The training sample is capped at ``max_rows`` whole texts and ``max_bytes``, half for each
    class. Null labels and ids are ignored. If there are no labels, the model scores every text 0.5.
    """
    sample = draw_sample(
        documents, get_valid_labels(labels, "quality"), max_rows, max_bytes
    )
    return SubwordModel.fit(sample, settings)


def quality_score(model: SubwordModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, computed without a shuffle.

    A null or empty text has no features and scores 0.5. Identical texts get the same score. Very
    long texts are processed in chunks without losing word bigrams or n-grams at chunk boundaries.
    """
    return map_text_batches(lambda batch: pa.array(model.scores(batch)), "double", text)
