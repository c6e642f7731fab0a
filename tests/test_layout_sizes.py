from pyspark.sql.functions import col, when

from carrel.plans.layouts import store_layout
from carrel.storage.folders import Folder
from carrel.storage.indexes import KeyIndex


def test_large_layout_bounds_bucket_size_and_splits_heavy_keys(
    spark, output, monkeypatch
):
    captured_metadata, row_id = [], col("id")
    monkeypatch.setattr(
        KeyIndex, "_store", lambda *args: captured_metadata.append(args[-1])
    )
    member_id = when(row_id % 20 == 0, -1).otherwise(row_id % 1000).alias("member_id")
    store_layout(
        spark.range(24_000_000).select(member_id), "member", Folder(spark, str(output))
    )
    [metadata] = captured_metadata
    assert metadata["rows"] / metadata["buckets"] < 1_100_000
    assert metadata["heavy_keys"] == [-1] and metadata["heavy_files"] > 1
