"""Filter and tokenize raw documents: ``python corpus_pipeline.py <corpus folder> <output folder>``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder and ``docs`` is
the previous stage's output. All but the last return complete rows of ``docs``, including any extra
columns. Null texts are treated as empty, texts are never truncated, and empty input gives empty
output. The first stage applies any ``BATCH_SETTINGS`` not already set on the session.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from carrel.llm.corpus import read_corpus_table
from carrel.llm.exact_dedup import drop_exact_duplicates
from carrel.llm.queries import (
    TOXICITY_HELD_OUT,
    balanced_mix,
    default_tokenizer,
    read_training_labels,
    tokenize_documents,
)
from carrel.llm.simhash import drop_near_duplicates
from carrel.llm.toxicity import drop_toxic
from carrel.session import build_session
from carrel.storage.scratch import Scratch

# Spark's default batch sizes suit narrow rows. With full texts they use hundreds of MB per executor.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels.

    Without labels, all rows are kept. A score equal to the threshold counts as toxic. Duplicate
    rows are kept or dropped together.
    """
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return drop_toxic(docs, read_training_labels(spark, sf_dir, TOXICITY_HELD_OUT))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single copy of the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and learned topics.

    Null is its own category. Duplicate rows are counted individually but sampled together.
    """
    return balanced_mix(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text, with a digest of the decoded text to verify a lossless round trip.

    Duplicate rows each produce their own output row.
    """
    return tokenize_documents(docs, default_tokenizer(spark))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = Scratch(keep=1)
    for _, stage in STAGES:
        with Scratch():
            docs = results.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the tokenized documents as Parquet."""
    parser = argparse.ArgumentParser(description="From raw documents to token ids.")
    parser.add_argument("source", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("carrel corpus pipeline"), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
