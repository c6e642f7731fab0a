"""Group spelling variants by reduced-alphabet neighbourhood generation (Boytsov, 2011).

A word has thousands of one-edit neighbours over a real alphabet, but only dozens once its letters
are hashed to a few symbols. Two words that are one edit apart reduce to words that are equal or
one edit apart. Each reduced word's full neighbourhood is therefore joined to the reduced
vocabulary, and candidate pairs are verified on the original strings. There are no false negatives.

Neighbourhoods are never shuffled. An edit within one segment of a word leaves the rest unchanged,
so the surrounding prefix and suffix serve as a blocking key, and the segment's edits are generated
and joined within each block. A word's segments cover all its positions. Oversized blocks are split
using shorter segments, so skew from common suffixes or hash collisions can't make a single task or
a word's candidate set grow with the vocabulary.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    left,
    levenshtein,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    stack,
    struct,
    substring,
    transform,
    translate,
    try_multiply,
    when,
    xxhash64,
)

from carrel.operators.joins import lookup
from carrel.session import shuffle_partitions, temporary_settings
from carrel.storage.scratch import Scratch, materialize

# Word characters: ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"
ALPHABET_SIZE = 4
BLOCK_WORDS = 4096

# The size in bytes of a segment's neighbourhood is quadratic in the segment length.
_MAX_SEGMENT_LENGTH = 64
# Lets a join reuse an existing partitioning on a subset of its join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def word_occurrences(
    documents: DataFrame, min_length: int, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of ``min_length`` or more letters in a text.

    Only A to Z are lowercased. Null or empty texts have no words. Duplicate rows are preserved.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    return documents.select("doc_id", explode(matches).alias("run")).select(
        "doc_id", translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    )


def count_words(occurrences: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Return ``(word, n)`` for words that meet ``min_length`` and ``min_count``, ignoring nulls."""
    eligible = occurrences.filter(F.length("word") >= min_length)
    return (
        eligible.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(
    words: DataFrame,
    *,
    ratio: float = 10,
    symbols: int = ALPHABET_SIZE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word in a ``(word, n)`` vocabulary.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced code point. The
    most frequent of these, with ties broken by code-point order, is the word's preferred ``form``
    if it is at least ``ratio`` times as frequent; otherwise ``form`` and ``form_n`` are null.
    ``root`` is the last word in the chain of forms, or the word itself if it has no form.

    Counts for duplicate words are summed. Rows with a null word or no positive count are dropped.
    Words may be of any length. An empty vocabulary produces no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could circle"
        )
    valid_words = words.filter(col("word").isNotNull() & (col("n") > 0))
    words = materialize(valid_words.groupBy("word").agg(F.sum("n").alias("n")))
    most_frequent = F.min(struct((-col("other_n")).alias("rarity"), "other", "other_n"))
    result_scratch = Scratch()
    with Scratch(), temporary_settings(words.sparkSession, _COPARTITIONED_JOIN_CONF):
        neighbour_stats = result_scratch.store(
            find_one_edit_pairs(words, symbols=symbols, block_words=block_words)
            .groupBy("word")
            .agg(count("*").alias("n_near"), most_frequent.alias("best"))
        )
    meets_ratio = col("best.other_n") >= try_multiply("n", lit(ratio))
    word_forms = materialize(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            when(meets_ratio, col("best.other")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(meets_ratio, col("best.other_n")).alias("form_n"),
        )
    )
    return word_forms.join(_find_roots(word_forms, ratio), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    words: DataFrame, *, symbols: int = ALPHABET_SIZE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return symmetric ``(word, other, other_n)`` pairs of distinct ``(word, n)`` one edit apart."""
    is_one_edit_apart = levenshtein("stretch", "other_stretch", 1) == 1
    # A doubled letter may span two segments. Keep the pair only where the words first differ.
    differs_in_segment = left("word", "stop") != left("other", "stop")
    return (
        generate_candidate_pairs(words, symbols=symbols, block_words=block_words)
        .filter(is_one_edit_apart & differs_in_segment)
        .select("word", "other", "other_n")
    )


def generate_candidate_pairs(
    words: DataFrame, *, symbols: int = ALPHABET_SIZE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Pair each word with every ``other`` in its blocks that is a reduced-alphabet neighbour."""
    if not 1 <= symbols <= len(digits):
        raise ValueError(f"A reduced alphabet has 1 to {len(digits)} symbols")
    assignments = _assign_blocks(words, block_words)
    assignments = assignments.repartition(
        shuffle_partitions(words.sparkSession), "block"
    )
    assignments = assignments.withColumn(
        "reduced", reduce_alphabet(col("stretch"), symbols)
    )
    vocabulary = assignments.select("block", "reduced", "word", "n", "stretch").toDF(
        "block", "neighbour", "other", "other_n", "other_stretch"
    )
    reduced_segment = col("reduced")
    alphabet = digits[:symbols]
    is_shorter = F.length("word") < col("length")
    neighbours = when(is_shorter, insertions(reduced_segment, alphabet)).otherwise(
        replacements_and_deletions(reduced_segment, alphabet)
    )
    probes = assignments.withColumn("neighbour", explode(array_distinct(neighbours)))
    return probes.join(vocabulary.hint("shuffle_hash"), ["block", "neighbour"])


def reduce_alphabet(word: Column, symbols: int) -> Column:
    """Hash each code point of the word to one of the first ``symbols`` digits."""
    letters = regexp_extract_all(word, lit("(?s)."), 0)
    hashed = transform(
        letters, lambda char: pmod(F.hash(char), lit(symbols)).cast("string")
    )
    return array_join(hashed, "")


def insertions(word: Column, alphabet: str) -> Column:
    """Return all strings formed by inserting one symbol at any position in the word."""
    return _splice_at_each_position(word, list(alphabet), removed=0)


def replacements_and_deletions(word: Column, alphabet: str) -> Column:
    """Return all one-symbol deletions and replacements of a non-empty word, including itself."""
    return _splice_at_each_position(word, ["", *alphabet], removed=1)


def _splice_at_each_position(
    word: Column, replacements: list[str], removed: int
) -> Column:
    def splice_at(position: Column) -> Column:
        return array(
            *(overlay(word, lit(text), position, removed) for text in replacements)
        )

    return flatten(transform(sequence(lit(1), F.length(word) + 1 - removed), splice_at))


def _assign_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to every block that may contain one of its one-edit neighbours.

    A block is a pattern such as ``spel____``. It holds matching words of the given ``length``, and
    those one letter shorter in the wildcard segment (``stretch``, from ``start`` to ``stop``). Only
    single-wildcard blocks, whose size is bounded by the alphabet, may exceed ``block_words``.
    """
    start = col("start")
    stop = col("stop")
    length = col("length")
    suffix = right("word", length - stop)
    block_key = concat_ws(":", start, stop, concat(left("word", start), suffix))
    segment = substring("word", start + 1, stop - start - (length - F.length("word")))
    prefix_hash = xxhash64(left("word", stop))
    width = F.max(stop - start)
    is_final = ((count("*") <= block_words) & (width <= _MAX_SEGMENT_LENGTH)) | (
        width == 1
    )

    pattern_lengths = explode(array(F.length("word"), F.length("word") + 1))
    pending = words.withColumn("length", pattern_lengths).withColumns(
        {"start": lit(0), "stop": length}
    )
    finalized = []
    while True:
        halves = _bisect_segments(pending).withColumn("block", block_key)
        blocks = materialize(
            halves.groupBy("block")
            .agg(
                is_final.alias("settled"),
                (F.min(prefix_hash) < F.max(prefix_hash)).alias("varied"),
            )
            .filter("varied")
        )
        members = materialize(
            lookup(halves, blocks, "block", "inner").select(*pending.columns, "settled")
        )
        finalized.append(members.filter("settled"))
        if blocks.filter("NOT settled").isEmpty():
            assignments = reduce(DataFrame.union, finalized).drop("settled")
            return assignments.withColumns({"block": block_key, "stretch": segment})
        pending = members.filter("NOT settled").drop("settled")


def _bisect_segments(segments: DataFrame) -> DataFrame:
    midpoint = shiftright(col("start") + col("stop"), 1)
    halves = stack(lit(2), "start", midpoint, midpoint, "stop").alias("start", "stop")
    return segments.select("word", "n", "length", halves).filter("start < stop")


def _find_roots(word_forms: DataFrame, ratio: float) -> DataFrame:
    """Return ``(word, root)`` for each word that has a form, using pointer jumping.

    Each link multiplies the count by at least ``ratio``, so the largest count bounds chain length.
    """
    roots = word_forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    max_chain_length = math.log(word_forms.agg(F.max("n")).first()[0] or 1, ratio)
    for _ in range(int(max_chain_length).bit_length()):
        ancestors = lookup(roots, roots.toDF("root", "further"), "root")
        roots = materialize(
            ancestors.select("word", coalesce("further", "root").alias("root"))
        )
    return roots
