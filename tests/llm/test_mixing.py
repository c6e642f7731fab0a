import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from carrel.llm.mixing import Marginal, build_nested_marginal, fit_mixture, rake
from carrel.llm.queries import balanced_mix, source_mix
from carrel.llm.topics import learn_topics
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, rows_of

SCHEMA = "doc_id bigint, text string, source string, lang string, topic string, tokens bigint"

local_and_distributed = pytest.mark.parametrize(
    "local_cells", [10_000, 0], ids=["memory", "cluster"]
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where one source has most tokens and language correlates with source."""
    rng, rows = random.Random(0), []
    for n in range(30_000):
        source = rng.choices(["web", "books", "code"], [6, 3, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.4) else "fr"
        rows.append((n, "", source, lang, rng.choice("aab"), rng.randint(1, 100)))
    return make_df(spark, SCHEMA, rows)


def shares(df, column: str, weight) -> dict:
    sums = dict(df.groupBy(column).agg(F.sum(weight)).collect())
    return {value: group_sum / sum(sums.values()) for value, group_sum in sums.items()}


def probabilities_by_source(mixture, df) -> dict:
    return dict(rows_of(mixture.weigh(df).select("source", "probability").distinct()))


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    counts = np.array([40.0, 10, 20, 30])
    indexes = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    (row_factors, col_factors), deviation = rake(
        counts, indexes, np.array([[0.5, 0.5], [0.3, 0.7]])
    )
    a, b, c, d = counts * row_factors[indexes[0]] * col_factors[indexes[1]]
    assert (a + b, a + c, a * d / (b * c), deviation) == pytest.approx(
        (0.5, 0.3, 6, 0), abs=1e-5
    )


def test_sample_matches_three_marginals_simultaneously(corpus, as_if_large):
    targets = {
        "source": {"web": 0.4, "books": 0.4, "code": 0.2},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"a": 0.55, "b": 0.45},
    }
    mixture = fit_mixture(
        corpus, [Marginal(*item) for item in targets.items()], "tokens", 0.4
    )
    sampled_df = mixture.draw(corpus)
    weighted_df = mixture.weigh(corpus)
    assert mixture.deviation < 1e-5
    for column, target_shares in targets.items():
        expected = shares(weighted_df, column, col("probability") * col("tokens"))
        assert expected == pytest.approx(target_shares, abs=1e-5)
        assert shares(sampled_df, column, "tokens") == pytest.approx(
            target_shares, abs=0.015
        )
    assert shares(weighted_df, "selected", "tokens")[True] == pytest.approx(
        0.4, abs=0.01
    )


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    mixture = fit_mixture(corpus, [Marginal("source")], "tokens", 0.5)
    sampled_rows = set(rows_of(mixture.draw(corpus)))
    assert sampled_rows == set(rows_of(mixture.draw(corpus.repartition(7))))
    assert sampled_rows != set(rows_of(mixture.draw(corpus, seed=1)))


@local_and_distributed
def test_redistributes_shortfall_of_small_and_missing_sources(corpus, local_cells):
    marginal = Marginal("source", {"code": 0.5, "books": 0.3, "absent": 0.2})
    mixture = fit_mixture(corpus, [marginal], "tokens", 0.25, local_cells=local_cells)
    probabilities = probabilities_by_source(mixture, corpus)
    assert probabilities == pytest.approx({"code": 1, "books": 0.5, "web": 0}, abs=0.02)


@local_and_distributed
def test_null_and_rare_values_get_separate_targets(spark, local_cells):
    sources = {
        "large": 9000,
        "rare": 10,
        "": 5,
        None: 985,
        "empty": None,
        "negative": -50,
    }
    df = make_df(
        spark, SCHEMA, [(0, "", name, "en", "a", n) for name, n in sources.items()]
    )
    uniform_marginals = [Marginal("source", exponent=0)]
    mixture = fit_mixture(
        df, uniform_marginals, "tokens", 0.09, local_cells=local_cells
    )
    # The budget is 900 tokens. The two rare sources contribute all 15 of theirs, and the other two
    # split the remainder evenly.
    expected = dict.fromkeys(sources, 1) | {"large": 442.5 / 9000, None: 442.5 / 985}
    assert probabilities_by_source(mixture, df) == pytest.approx(expected)


def test_upweights_long_tail_relative_to_dominant_source(spark, tmp_path):
    sources = ["hot"] * 500 + [f"small{n}" for n in range(1000)]
    rows = [(n, "two words", "en", source) for n, source in enumerate(sources)]
    make_edge_case_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = shares(
        source_mix(spark, tmp_path), "source", col("tokens") * col("probability")
    )
    total = 500**0.7 + 1000
    assert actual == pytest.approx(
        dict.fromkeys(sources, 1 / total) | {"hot": 500**0.7 / total}
    )


def test_distributed_raking_matches_in_memory_raking(corpus, as_if_large):
    tail = when(col("doc_id") % 3 > 0, col("doc_id") % 1000).cast("string")
    marginals = [Marginal(coalesce(tail, lit("hot"))), Marginal("lang", {"fr": 0.45})]
    fits = [
        fit_mixture(corpus, marginals, "tokens", 0.3, local_cells=n)
        for n in (10_000, 0)
    ]
    in_memory, distributed = (
        dict(rows_of(fit.weigh(corpus).select("doc_id", "probability"))) for fit in fits
    )
    assert len(distributed) == 30_000 and distributed == pytest.approx(
        in_memory, rel=1e-9
    )
    assert all(fit.deviation < 1e-6 for fit in fits)


def test_reports_deviation_for_conflicting_targets(corpus):
    marginals = [Marginal("lang", {"en": 0.9}), Marginal("lang", {"en": 0.2})]
    mixture = fit_mixture(corpus, marginals, "tokens", 0.2)
    assert mixture.deviation > 0.3
    assert all(
        0 < p <= 1
        for p, in rows_of(mixture.weigh(corpus).select("probability").distinct())
    )


def test_reports_non_convergence_after_max_sweeps(corpus, caplog):
    marginals = [Marginal("source"), Marginal("lang")]
    mixture = fit_mixture(corpus, marginals, "tokens", 0.4, max_sweeps=2)
    assert 1e-6 < mixture.deviation < 0.01 and not mixture.converged
    assert "After 2 sweeps" in caplog.text


def test_probabilities_match_per_document_raking(corpus):
    rows = rows_of(corpus.filter("doc_id < 600"))
    marginals = [Marginal(column) for column in ("source", "lang", "topic")]
    probabilities = {row[0]: 1.0 for row in rows}
    for column in (2, 3, 4) * 30:
        counts, weighted_counts = Counter(), Counter()
        for row in rows:
            counts[row[column]] += row[5]
            weighted_counts[row[column]] += row[5] * probabilities[row[0]]
        scale = 0.3 * counts.total() / sum(tokens**0.7 for tokens in counts.values())
        for row in rows:
            probabilities[row[0]] *= (
                scale * counts[row[column]] ** 0.7 / weighted_counts[row[column]]
            )
    subset_df = corpus.filter("doc_id < 600")
    weighted_df = (
        fit_mixture(subset_df, marginals, "tokens", 0.3)
        .weigh(subset_df, ["doc_id"])
        .drop("selected")
    )
    assert dict(rows_of(weighted_df)) == pytest.approx(probabilities, abs=1e-5)


def test_nested_marginal_converges_when_topic_correlates_with_language(corpus):
    df = corpus.withColumn(
        "topic", when(col("lang") == "en", col("topic")).otherwise("c")
    )
    nested_marginal = build_nested_marginal(df, "topic", "lang", "tokens")
    assert not fit_mixture(
        df, [Marginal("lang"), Marginal("topic")], "tokens", 0.4
    ).converged
    assert fit_mixture(df, [Marginal("lang"), nested_marginal], "tokens", 0.4).converged


def test_edge_case_rows_and_empty_table(spark, tmp_path):
    documents = make_edge_case_documents(spark)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    mix_rows = source_mix(spark, tmp_path).collect()
    assert len(mix_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 < row.probability <= 1 for row in mix_rows
    )
    input_counts = Counter(rows_of(documents))
    sampled_counts = Counter(rows_of(balanced_mix(documents)))
    assert sampled_counts and all(
        count == input_counts[row] for row, count in sampled_counts.items()
    )
    selected_counts = Counter(row.doc_id for row in mix_rows if row.selected)
    assert selected_counts == Counter(row[0] for row in sampled_counts.elements())
    assert rows_of(balanced_mix(make_edge_case_documents(spark, []))) == []
    weighted_df = fit_mixture(documents, [Marginal("lang")], lit(1), 0.5).weigh(
        documents
    )
    assert sorted(weighted_df.columns) == sorted(documents.columns)


def test_profiles_count_all_words_regardless_of_chunking(spark):
    texts = [
        None,
        "",
        LONG_TEXT,
        "語" * 300_000,
        "wörter\n" * 100_000,
        "a telescope, the Telescope",
    ]
    profiles = sorted(
        learn_topics(make_documents(spark, texts), rounds=1).profiles.collect()
    )
    assert [row.tokens for row in profiles] == [0, 0, 60_000, 300_000, 100_000, 4]


def test_recovers_synthetic_topics_across_languages(spark):
    rng, rows = random.Random(2), []
    for n in range(1200):
        lang, true_topic = rng.choice(["en", "en", "fr"]), min(n % 8, 4)
        background_words = [f"{lang}{word}" for word in generate_text(n, 90).split()]
        topic_terms = [f"subject{true_topic}term{rng.randrange(40)}" for _ in range(30)]
        rows.append((n, " ".join(background_words + topic_terms), lang, None))
    documents = make_edge_case_documents(spark, rows)
    model = learn_topics(documents, topics=5)
    predicted = dict(rows_of(model.profiles.drop("tokens")))
    top_pairs = Counter(
        (min(n % 8, 4), topic) for n, topic in predicted.items()
    ).most_common(5)
    assert (
        len({topic for (_, topic), _ in top_pairs})
        == len({label for (label, _), _ in top_pairs})
        == 5
    )
    assert sum(count for _, count in top_pairs) > 0.98 * len(rows)
    assert dict(rows_of(documents.select("doc_id", model.topic))) == predicted


def test_sample_mix_matches_all_three_marginals(spark, sample):
    mix = source_mix(spark, sample)
    expected_tokens = col("tokens") * col("probability")
    for column in ("lang", "source"):
        weights = {
            value: share**0.7 for value, share in shares(mix, column, "tokens").items()
        }
        target_shares = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert shares(mix, column, expected_tokens) == pytest.approx(
            target_shares, abs=1e-3
        )
    target_shares = build_nested_marginal(mix, "topic", "lang", "tokens").shares
    assert shares(mix, "topic", expected_tokens) == pytest.approx(
        target_shares, abs=1e-3
    )


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError):
        Marginal("source", {"a": 0.7, "b": 0.7})
