"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages with adjacent paths on a host share a template. Their lines are aligned by longest common
subsequence, and shared lines are removed as boilerplate. However, a neighbour may be a duplicate of
the page, and a pairwise diff can't distinguish that from a different short article in a large
template. A first pass therefore counts which lines recur at which element paths across each host.
See :mod:`carrel.llm.articles` for how the two signals are combined.
"""

import pickle
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby, islice, repeat
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    struct,
    xxhash64,
)

from carrel.llm.articles import line_key, extract_article_lines
from carrel.llm.batches import map_text_batches
from carrel.llm.blocks import Blocks
from carrel.llm.corpus import null_to_empty
from carrel.llm.html_lines import Line, parse_lines
from carrel.llm.markup import TagInfoCache
from carrel.operators.joins import lookup
from carrel.storage.scratch import materialize

# A line is common if it appears on at least 1 in N of a host's pages. This bounds a host's common
# lines at N times its average lines per page, regardless of host size.
COMMON_ONE_IN = 16

_PAGES_PER_BATCH = 64
# Sentinel key emitted by every non-empty page to count pages per host. No real line has this key.
_ANY_LINE_KEY = 0
_LETTER = re.compile(r"[^\W\d]")
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
# Captures the host (without user info, port or a leading "www.") and the path with its query.
_URL_PATTERN = r"(?is)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*([^#]*)"


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    lines: list[Line]
    # Number of output rows, one per duplicate; 0 if the page is only overlap from another block.
    results: int


def extract_main_text(pages: DataFrame, *, reach: int = 4) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each input row ``(page_id, url, html)``.

    Each host's pages are sorted by path and ``page_id``, and each page is compared with ``reach``
    neighbours on either side. Hosts are partitioned into overlapping ranges, so large hosts are
    spread across tasks and the result doesn't depend on partition boundaries. Parsed lines are
    shuffled once, and no page is collected or broadcast. Text blocks are separated by a blank line.

    Null or empty HTML produces empty text. A page with no URL, or with no other distinct page on
    its host, is extracted from its markup alone. Duplicate rows count as one neighbour, but each
    gets an output row. Pages are never truncated; aligning two that share n lines in different
    orders takes about n * n / 30 machine operations.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    page_id = col("page_id").cast("bigint")
    pages = pages.select(page_id, "url", "html", lower(host).alias("host"))
    row_id = (
        lpad(F.hex(number), 16, "0") for number in ("page_id", xxhash64("url", "html"))
    )
    pages = pages.withColumn(
        "place", concat_ws("\0", "host", path, *row_id).cast("binary")
    )
    blocks = Blocks.of(pages, "place", reach)

    lines = map_text_batches(_serialize_lines, "binary", "html").alias("lines")
    block_pages = blocks.place(
        pages.select("host", "place", "page_id", "url", lines), "place"
    )
    host_start, host_end = (
        concat("host", lit(suffix)).cast("binary") for suffix in "\0\1"
    )
    common_lines = blocks.place(find_common_lines(pages), host_start, host_end)
    partitioned = blocks.deal(
        block_pages.unionByName(common_lines, allowMissingColumns=True)
    )
    # A host's common-lines row has a null ``place``, so it sorts before the host's pages.
    texts = partitioned.sortWithinPartitions("block", "host", "place").mapInArrow(
        partial(_extract_batches, reach), "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def find_common_lines(pages: DataFrame) -> DataFrame:
    """Return ``(host, common)``: each host's recurring line keys with page counts (``pages``).

    Lines that appear only in duplicates of one article are excluded, however many there are.
    """
    signature = map_text_batches(
        _compute_page_signatures, "keys array<bigint>, story bigint", "html"
    ).alias("outline")
    recurring = materialize(
        pages.filter(col("host") != "")
        .select("host", signature)
        .select("host", "outline.story", explode_outer("outline.keys").alias("key"))
        .groupBy("host", "key")
        .agg(
            count("key").alias("pages"),
            (F.min("story") < F.max("story")).alias("varied"),
        )
        .filter("varied")
    )
    host_sizes = recurring.filter(col("key") == _ANY_LINE_KEY).select(
        "host", col("pages").alias("size")
    )
    return (
        lookup(
            recurring.filter(col("key") != _ANY_LINE_KEY),
            materialize(host_sizes),
            "host",
            "inner",
        )
        .filter(col("pages") * COMMON_ONE_IN >= col("size"))
        .groupBy("host")
        .agg(collect_list(struct("key", "pages")).alias("common"))
    )


def _read(run: list[bytes]) -> Iterator[list[Line]]:
    tag_cache = TagInfoCache()
    return (parse_lines(html.decode(errors="replace"), tag_cache) for html in run)


def _compute_page_signatures(run: list[bytes]) -> pa.Array:
    """Return each page's distinct line keys and content hash.

    The hash ignores boilerplate, links and lines without letters, such as numeric timestamps.
    """
    signatures = []
    for lines in _read(run):
        texts = (line.text for line in lines if not (line.is_aside or line.is_link))
        content_hash = zlib.crc32(
            "\n".join(filter(_LETTER.search, texts)).encode(errors="replace")
        )
        signatures.append(
            ([_ANY_LINE_KEY, *set(map(line_key, lines))] if lines else [], content_hash)
        )
    return pa.array(
        signatures, pa.struct({"keys": pa.list_(pa.int64()), "story": pa.int64()})
    )


def _serialize_lines(run: list[bytes]) -> pa.Array:
    """Parse each page and serialize its lines as a compressed pickle.

    Uses plain tuples because classes are shipped to tasks by value and can't be pickled by name
    there.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(pickle.dumps(list(map(tuple, lines)))) for lines in _read(run)]
    )


def _extract_batches(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _PAGES_PER_BATCH)
        for row in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
    )
    hosts = groupby(rows, itemgetter("block", "host"))
    results = chain.from_iterable(
        _extract_host_texts(group, reach if host else 0) for (_, host), group in hosts
    )
    while chunk := list(islice(results, _PAGES_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], _RESULT_SCHEMA)


def _extract_host_texts(rows: Iterator[Mapping], reach: int) -> Iterator[tuple]:
    """Extract text for one host in one block, using a sliding window of ``2 * reach + 1`` pages."""
    first = next(rows)
    common = {line["key"]: line["pages"] for line in first["common"] or []}
    window = deque([None] * (2 * reach + 1), maxlen=2 * reach + 1)
    for next_page in chain(
        _deserialize_pages(rows if common else chain([first], rows)), [None] * reach
    ):
        window.append(next_page)
        if (page := window[reach]) and page.results:
            neighbours = [
                other.lines for other in window if other and other is not page
            ]
            text = "\n\n".join(extract_article_lines(page.lines, neighbours, common))
            yield from repeat((page.page_id, page.url, text), page.results)


def _deserialize_pages(rows: Iterable[Mapping]) -> Iterator[_Page]:
    decompress = zstandard.ZstdDecompressor().decompress
    for _, duplicates in groupby(rows, itemgetter("place")):
        row = next(duplicates)
        lines = list(map(Line._make, pickle.loads(decompress(row["lines"]))))
        n_output_rows = 1 + sum(1 for _ in duplicates) if row["at_home"] else 0
        yield _Page(row["page_id"], row["url"], lines, n_output_rows)
