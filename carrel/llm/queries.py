"""Queries that apply the operators to a corpus folder's tables with production settings.

The folder contains ``documents (doc_id, text, lang, source)``, ``labels (doc_id, quality, toxic)``
and ``pages (page_id, url, html)`` as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2, size

from carrel.llm.bpe import Tokenizer
from carrel.llm.corpus import document_key, null_to_empty, read_corpus_table
from carrel.llm.exact_dedup import find_exact_duplicates
from carrel.llm.licenses import scan_licenses
from carrel.llm.mixing import Marginal, Mixture, build_nested_marginal, fit_mixture
from carrel.llm.page_text import extract_main_text
from carrel.llm.piece_encoder import PieceEncoder
from carrel.llm.quality import fit_quality, quality_score
from carrel.llm.simhash import find_near_duplicates
from carrel.llm.token_files import read_token_files, write_token_files
from carrel.llm.topics import learn_topics
from carrel.llm.toxicity import classify_toxicity
from carrel.llm.training import in_fold
from carrel.storage.folders import output_folder
from carrel.storage.scratch import materialize

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
PREDICTION_THRESHOLD = 0.7
MIX_KEEP_SHARE = 0.6

# The (fold, number of folds) held out from each classifier's training for evaluation.
TOXICITY_HELD_OUT = 1, 3
QUALITY_HELD_OUT = 2, 4


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag those rejected by their language's threshold."""
    documents = read_corpus_table(spark, folder, "documents")
    classified = classify_toxicity(
        documents, read_training_labels(spark, folder, TOXICITY_HELD_OUT)
    )
    return classified.select(
        *_prediction_columns(TOXICITY_HELD_OUT), "threshold", "rejected"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score."""
    documents = read_corpus_table(spark, folder, "documents")
    model = fit_quality(
        documents, read_training_labels(spark, folder, QUALITY_HELD_OUT)
    )
    scored = documents.select("doc_id", quality_score(model).alias("score"))
    return scored.select(*_prediction_columns(QUALITY_HELD_OUT))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    documents = read_corpus_table(spark, folder, "documents")
    return tokenize_documents(documents, default_tokenizer(spark)).drop("token_ids")


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and CRC-32."""
    path = (output_folder(spark, output) / "token_files").path
    encoder = PieceEncoder.from_file(_tokenizer_path(tokenizer_folder, TOKENIZER_FILE))
    write_token_files(
        read_corpus_table(spark, folder, "documents"), encoder, path, end_id=END_ID
    )
    stored = read_token_files(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Detect common licenses in each document."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's topic, :func:`balanced_mix` probability and whether it was sampled."""
    documents = read_corpus_table(spark, folder, "documents")
    topics = learn_topics(documents, ["doc_id", "source", "lang", document_key()])
    profiles = materialize(topics.profiles)
    columns = ["doc_id", "source", "lang", "topic", "tokens"]
    return _fit_balanced_mixture(profiles).weigh(profiles, columns, key="key")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint")).drop(
        "key"
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its text."""
    digest = sha2(null_to_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_corpus_table(spark, folder, "documents"), carry=[digest]
    )


def read_training_labels(
    spark: SparkSession, folder: str, held_out: tuple[int, int]
) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus_table(spark, folder, "labels").filter(~in_fold(*held_out))


def balanced_mix(documents: DataFrame) -> DataFrame:
    """Sample documents to balance sources, languages and learned topics."""
    topics = learn_topics(documents, ["source", "lang"])
    mixture = _fit_balanced_mixture(materialize(topics.profiles))
    return mixture.reading(["source", "lang", topics.topic]).draw(documents)


def default_tokenizer(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_folder`` (default: ``$TOKENIZER_DIR``)."""
    return Tokenizer.from_file(spark, _tokenizer_path(tokenizer_folder, RANKS_FILE))


def tokenize_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids)`` for each document.

    ``decoded_sha256`` matches the hash of the original text if the round trip is lossless.
    """
    return documents.select("doc_id", tokenizer.round_trip().alias("tokens")).select(
        "doc_id",
        size("tokens.ids").cast("bigint").alias("n_tokens"),
        sha2("tokens.packed", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
        col("tokens.ids").alias("token_ids"),
    )


def _fit_balanced_mixture(profiles: DataFrame) -> Mixture:
    topic_marginal = build_nested_marginal(profiles, "topic", "lang", "tokens")
    marginals = [Marginal("source"), Marginal("lang"), topic_marginal]
    return fit_mixture(profiles, marginals, "tokens", MIX_KEEP_SHARE)


def _tokenizer_path(tokenizer_folder: str | None, filename: str) -> str:
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{folder}/{filename}"


def _prediction_columns(held_out: tuple[int, int]) -> list[Column | str]:
    predicted = (col("score") >= PREDICTION_THRESHOLD).cast("int")
    return [
        "doc_id",
        in_fold(*held_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
