"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row score threshold rejected length prefix digest kept keep_id count fingerprint mask"
    " block place lines turns total part words shingles band template tokens topic value0 label"
    " probability selected leaf root proof tree name node start stop ids file content origin"
    " _slot _salt a.b"
).split()

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu é ñ".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of synthetic words in which short words repeat most often."""
    rng = random.Random(seed)
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


LONG_TEXT = generate_text(0, 60_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\v\f", "en", None),
    (4, "One", None, "a"),
    (5, "TWO  Wörds\n", "de", "b"),
    (6, "said twice in one and the same row", "en", "a"),
    (6, "said twice in one and the same row", "en", "a"),
    (7, "the id is reused for this", "en", "b"),
    (7, "and for that, which differs", "en", "b"),
    (None, "no id at all, but a text", "en", "a"),
    (None, "another text that lacks an id", "fr", "a"),
    (
        8,
        "日本語 😀\0\N{NO-BREAK SPACE}ÉÀ İ e\N{COMBINING ACUTE ACCENT} \x1c\x85",
        "ja",
        "c",
    ),
    (-(2**63), LONG_TEXT, "en", "c"),
    (2**63 - 1, LONG_TEXT + "!", "en", "c"),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "web") for n, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators create."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(
    spark: SparkSession, rows: Sequence[tuple] = tuple(EDGE_CASE_DOCUMENTS)
) -> DataFrame:
    """Create null, empty, long and duplicate rows across partitions, with conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def sample_column(data_dir: str, table: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def runs_python(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
