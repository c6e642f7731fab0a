"""Process text with NumPy inside Spark tasks, in batches of bounded byte size."""

import codecs
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from carrel.llm.corpus import null_to_empty
from carrel.llm.words import trim_to_word_boundary

# Small enough that arrays with one entry per byte of a batch fit in the CPU cache.
MAX_BATCH_BYTES = 2**17


def map_text_batches(
    fn: Callable[[list[bytes]], pa.Array],
    return_type: DataType | str,
    text: Column | str = "text",
) -> Column:
    """Apply ``fn`` to batches of UTF-8 text, each holding many short texts or one long one."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in batch_slices(pc.binary_length(texts).to_numpy()):
                yield fn(texts[batch_slice].to_pylist())

    return process_batches(null_to_empty(text).cast("binary"))


def batch_slices(sizes: Sequence[int], limit: int = MAX_BATCH_BYTES) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, offset + limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def chunk_text(text: bytes) -> Iterator[bytes]:
    """Split text at word boundaries into one or more chunks of bounded size.

    A word is split only if it is longer than a chunk, and then at a character boundary.
    """
    start = 0
    while len(text) - start > MAX_BATCH_BYTES:
        # The decoder leaves out an incomplete multi-byte character at the end of the window.
        window, _ = codecs.utf_8_decode(
            text[start : start + MAX_BATCH_BYTES], "surrogateescape", False
        )
        chunk = trim_to_word_boundary(window).encode(errors="surrogateescape")
        yield chunk
        start += len(chunk)
    yield text[start:]
