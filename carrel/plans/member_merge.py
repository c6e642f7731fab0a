"""Entity resolution: detect duplicate members and merge them under one canonical id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    size,
    unix_date,
)

from carrel.functions.text import normalize_text
from carrel.operators.components import connected_components
from carrel.operators.joins import lookup
from carrel.operators.overlaps import overlap_links
from carrel.sources.library import Library, Source, open_library
from carrel.sources.schemas import LOAN_COLUMNS
from carrel.storage.folders import output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable


def duplicate_member_merge(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    min_days: int = 3,
    min_share: float = 0.25,
) -> DataFrame:
    """Deduplicate members who have the same name and borrow on the same days.

    Name matching ignores case, accents and extra whitespace. Two members with the same name are
    linked if they share at least ``min_days`` loan dates, covering at least ``min_share`` of the
    smaller set of dates. Each connected component is merged into its lowest id.

    Writes ``member_id_mapping``, ``merged_members`` and ``loans_of_merged_members``, and returns
    every member with their canonical id and their loan counts before and after the merge.
    """
    library = open_library(spark, source)
    folder = output_folder(spark, output)
    canonical_id = coalesce("kept_id", "member_id")
    with Scratch():
        components = connected_components(
            materialize(_link_members(library, min_days, min_share))
        )
        groups = components.groupBy("component").agg(
            F.min("node").alias("kept_id"), count("*").alias("group_size")
        )
        id_map = lookup(
            components.withColumnRenamed("node", "member_id"), groups, "component"
        )
        id_map = materialize(id_map.drop("component"))
        members = library.members.join(id_map, "member_id", "left").withColumn(
            "kept_id", canonical_id
        )
        mapped_loans = library.loans_with(member_id=id_map)
        tables = {
            "member_id_mapping": members.drop("name").fillna(1, ["group_size"]),
            "merged_members": members.filter("member_id = kept_id").select(
                "member_id", "name"
            ),
            "loans_of_merged_members": mapped_loans.withColumn(
                "member_id", canonical_id
            ).select(*LOAN_COLUMNS),
        }
        staged = [StoredTable(folder / name).stage(df) for name, df in tables.items()]
    mapping, _, loans = (version.commit() for version in staged)

    for name, df in {"loans_before": library.loans, "loans_after": loans}.items():
        counts = df.groupBy("member_id").agg(count("*").alias(name))
        mapping = mapping.join(counts, "member_id", "left").fillna(0, [name])
    return mapping


def _link_members(library: Library, min_days: int, min_share: float) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect matching members, even for very common names."""
    loan_dates = library.loans.groupBy("member_id").agg(
        collect_set(unix_date("start_date")).alias("items")
    )
    min_overlap = greatest(ceil(size("items") * min_share), lit(max(min_days, 1)))
    return overlap_links(
        loan_dates.filter(size("items") >= min_days)
        .join(_members_with_shared_names(library.members), "member_id")
        .withColumnsRenamed({"name_id": "group", "member_id": "node"})
        .withColumn("needed", min_overlap.cast("int"))
    )


def _members_with_shared_names(members: DataFrame) -> DataFrame:
    """Return ``(member_id, name_id)`` for members whose normalized name is not unique."""
    normalized_name = normalize_text("name").alias("plain")
    named_members = materialize(members.select("member_id", normalized_name)).filter(
        "plain != ''"
    )
    duplicate_names = (
        named_members.groupBy("plain")
        .agg(F.min("member_id").alias("name_id"), count("*").alias("bearers"))
        .filter(col("bearers") > 1)
    )
    return lookup(named_members, duplicate_names, "plain", "inner").select(
        "member_id", "name_id"
    )
