import hashlib

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from carrel.storage.scratch import materialize
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
    sample_column,
)
from tests.support import make_df, rows_of


def collect_stage_results(spark, documents, data_dir: str) -> list:
    results = [documents]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    return results


def test_each_stage_transforms_previous_stage_output(spark, sample):
    documents = spark.read.parquet(f"{sample}/documents.parquet")
    near_duplicates = documents.filter("doc_id < 50").withColumns(
        {"doc_id": col("doc_id") + 10_000, "text": concat("text", lit("\n\t"))}
    )
    *filtered, tokens = collect_stage_results(
        spark, documents.union(near_duplicates), sample
    )
    texts = (dict(rows_of(df.select("doc_id", "text"))) for df in filtered)
    raw, clean, exact_deduped, near_deduped, mixed = texts
    assert (
        raw.items()
        > clean.items()
        > exact_deduped.items()
        > near_deduped.items()
        > mixed.items()
    )
    assert max(near_deduped) < 10_000 < max(exact_deduped)

    toxic = sample_column(sample, "labels", "toxic")
    retained = [[n in clean for n in toxic if toxic[n] == label] for label in (0, 1)]
    assert sum(retained[0]) > 0.98 * len(retained[0]) and sum(retained[1]) < 0.15 * len(
        retained[1]
    )
    assert sorted(exact_deduped.values()) == sorted(set(clean.values()))
    assert len(mixed) / len(near_deduped) == pytest.approx(0.6, abs=0.07)
    digests = {
        n: hashlib.sha256(text.encode()).hexdigest() for n, text in mixed.items()
    }
    assert dict(rows_of(tokens.select("doc_id", "decoded_sha256"))) == digests


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_run_on_edge_case_and_empty_tables(spark, tmp_path, rows):
    make_edge_case_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    actual = rows_of(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "decoded_sha256")
    )
    allowed = {
        (n, hashlib.sha256((text or "").encode()).hexdigest()) for n, text, *_ in rows
    }
    assert (
        bool(actual) == bool(rows)
        and len(set(actual)) == len(actual)
        and set(actual) <= allowed
    )
