"""Store a corpus as token id files that support random access by document.

A folder contains the data files, in the :mod:`carrel.llm.seekable` format, and an ``index`` table
with one row per file. Readers only see indexed files, and the index is committed last, so a lost
executor, duplicate task attempt or cancelled job can at worst leave orphaned files.

Texts are shuffled once to range-partition them by ``doc_id``. Each task encodes its partition and
streams it to size-limited files through Arrow, which supports HDFS, S3, GCS and mounted folders.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from carrel.llm.batches import batch_slices
from carrel.llm.corpus import null_to_empty
from carrel.llm.piece_encoder import PieceEncoder
from carrel.llm.seekable import DamagedTokenFile, TokenFile, TokenFileWriter
from carrel.operators.joins import lookup
from carrel.session import shuffle_partitions
from carrel.storage.folders import Folder
from carrel.storage.tables import StoredTable

MAX_FILE_TOKENS = 2**28

_MAX_FILE_DOCUMENTS = 2**18
_ENCODE_BATCH_BYTES = 2**23
_BATCH_TOKENS = 2**19

_FILES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "range": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_FAULTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "file": pa.string(), "fault": pa.string()}
)


class _OutputConfig(NamedTuple):
    uri: str
    end_id: int | None
    id_bytes: int
    file_tokens: int


def write_token_files(
    documents: DataFrame,
    encoder: PieceEncoder,
    path: str,
    *,
    end_id: int | None = None,
    file_tokens: int = MAX_FILE_TOKENS,
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row, append ``end_id`` and write in ``doc_id`` order.

    Returns ``(file, start, n_tokens, doc_ids)`` for each file, where ``start`` is its global token
    offset. The writer rolls over to a new file after reaching ``file_tokens``, but never splits a
    document. Writing to the same path again atomically replaces the corpus for readers.

    Null text is treated as empty and produces only the end id. Null document ids sort first, and
    ties are broken by text hash. Duplicate rows are preserved. Empty input produces no files.
    """
    spark = documents.sparkSession
    folder = Folder(spark, str(path))
    id_bytes = 2 if max(encoder.largest_id, end_id or 0) < 2**16 else 4
    output = _OutputConfig(
        folder.new_child("tokens").uri, end_id, id_bytes, file_tokens
    )
    # The source partition id acts as a salt, letting duplicate rows spread across partitions.
    tiebreakers = {"content": xxhash64("text"), "origin": spark_partition_id()}
    sorted_documents = (
        documents.select(
            col("doc_id").cast("bigint"), null_to_empty().cast("binary").alias("text")
        )
        .withColumns(tiebreakers)
        .repartitionByRange(shuffle_partitions(spark), "doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", "content")
    )
    write = partial(_write_range, spark.sparkContext.broadcast(encoder), output)
    StoredTable(folder / "index").replace(
        sorted_documents.mapInArrow(write, from_arrow_schema(_FILES_SCHEMA))
    )
    return list_token_files(spark, path)


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, start, n_tokens, doc_ids)`` per file, with names relative to ``path``."""
    files = StoredTable(Folder(spark, str(path)) / "index").read()
    # One row per write task regardless of corpus size, so the unpartitioned window stays small.
    range_totals = files.groupBy("range").agg(F.sum("n_tokens").alias("total"))
    range_offset = F.sum("total").over(Window.orderBy("range")) - col("total")
    return files.join(
        range_totals.select("range", range_offset.alias("before")), "range"
    ).select(
        "file", (col("before") + col("start")).alias("start"), "n_tokens", "doc_ids"
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    *,
    only: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each stored document, verifying its checksum.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed``, a binary
    value of little-endian unsigned 32-bit integers. Pass a DataFrame with a ``doc_id`` column as
    ``only`` to fetch and decompress just those documents; null and unknown ids are ignored. A
    corrupt file fails the job; use :func:`find_corrupt_documents` to list the affected documents.
    """
    files = list_token_files(spark, path)
    if only is None:
        requests = files.select(
            "file", "start", lit(None).cast("array<int>").alias("places")
        )
    else:
        frames = files.select(
            "file", "start", posexplode("doc_ids").alias("place", "doc_id")
        )
        requests = (
            lookup(frames, only.select("doc_id").distinct(), "doc_id", "left_semi")
            .groupBy("file", "start")
            .agg(sort_array(collect_list("place")).alias("places"))
        )
    metadata_fields = dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64())
    schema = pa.schema(
        metadata_fields | {"ids": pa.binary() if packed else pa.list_(pa.int32())}
    )
    read = partial(_read_files, Folder(spark, str(path)).uri, schema)
    partitioned_requests = requests.repartitionByRange(
        shuffle_partitions(spark), "start", "file"
    )
    return partitioned_requests.mapInArrow(read, from_arrow_schema(schema))


def find_corrupt_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, file, fault)`` for each stored document that can't be read back intact.

    Every frame is decompressed and verified against its checksum. Frames are independent, so a
    corrupt frame affects only its own document. All documents in a file are reported if the file is
    missing, its tables are corrupt, or its ids or token count differ from the index. Null and
    duplicate ids are reported once per unreadable frame. A valid or empty corpus returns no rows.
    """
    files = list_token_files(spark, path).repartition(shuffle_partitions(spark), "file")
    validate = partial(_validate_files, Folder(spark, str(path)).uri)
    return files.mapInArrow(validate, from_arrow_schema(_FAULTS_SCHEMA))


def _write_range(
    encoder: Broadcast, output: _OutputConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _locate(output.uri)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    documents = _encode_documents(encoder.value, output, batches)
    for file_index, first_document in enumerate(documents):
        name = f"part-{partition_id:06d}-{file_index:05d}-{uuid.uuid4().hex}.zst"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{name}", None, buffer_size=2**20
        ) as stream:
            writer = TokenFileWriter(stream, output.id_bytes)
            for doc_id, token_ids in chain([first_document], documents):
                writer.add(doc_id, token_ids)
                if (
                    writer.tokens >= output.file_tokens
                    or len(writer.doc_ids) == _MAX_FILE_DOCUMENTS
                ):
                    break
            writer.finish()
        row = (
            f"{folder.rpartition('/')[2]}/{name}",
            partition_id,
            token_offset,
            writer.tokens,
            writer.doc_ids,
        )
        yield pa.record_batch([[value] for value in row], _FILES_SCHEMA)
        token_offset += writer.tokens


def _encode_documents(
    encoder: PieceEncoder, output: _OutputConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    suffix = np.array(
        [] if output.end_id is None else [output.end_id], f"u{output.id_bytes}"
    )
    for batch in batches:
        for batch_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            encoded_texts = encoder.encode(batch["text"][batch_slice].to_pylist())
            for doc_id, token_ids in zip(
                batch["doc_id"][batch_slice].to_pylist(), encoded_texts
            ):
                yield doc_id, np.concatenate([token_ids, suffix], dtype=suffix.dtype)


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _locate(uri)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{request['file']}") as stream:
            file = TokenFile(stream)
            frame_indices = np.array(request["places"] or range(len(file)))
            for batch_slice in batch_slices(file.lengths[frame_indices], _BATCH_TOKENS):
                batch_indices = frame_indices[batch_slice]
                columns = [
                    [file.doc_ids[i] for i in batch_indices],
                    request["start"] + file.starts[batch_indices],
                    file.lengths[batch_indices],
                    _ids_column(
                        (file[i] for i in batch_indices), schema.field("ids").type
                    ),
                ]
                yield pa.record_batch(columns, schema)


def _validate_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _locate(uri)
    # Convert one row at a time, since each file's document ids take megabytes as Python objects.
    for entry in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        name, doc_ids = entry["file"], entry["doc_ids"]
        try:
            with fs.open_input_file(f"{folder}/{name}") as stream:
                faults = list(
                    _find_frame_faults(TokenFile(stream), doc_ids, entry["n_tokens"])
                )
        except FileNotFoundError:
            faults = [(doc_id, "The file is missing") for doc_id in doc_ids]
        except DamagedTokenFile as error:
            faults = [(doc_id, str(error)) for doc_id in doc_ids]
        if faults:
            corrupt_ids, reasons = map(list, zip(*faults))
            yield pa.record_batch(
                [corrupt_ids, [name] * len(corrupt_ids), reasons], _FAULTS_SCHEMA
            )


def _find_frame_faults(
    file: TokenFile, doc_ids: list[int | None], n_tokens: int
) -> Iterator[tuple[int | None, str]]:
    if file.doc_ids != doc_ids or file.lengths.sum() != n_tokens:
        raise DamagedTokenFile("The file differs from what the index lists")
    for frame_index, doc_id in enumerate(doc_ids):
        try:
            file[frame_index]
        except DamagedTokenFile as error:
            yield doc_id, str(error)


def _ids_column(documents: Iterable[np.ndarray], data_type: pa.DataType) -> pa.Array:
    int32_arrays = [ids.astype("<i4") for ids in documents]
    return pa.array(
        (
            [ids.tobytes() for ids in int32_arrays]
            if data_type == pa.binary()
            else int32_arrays
        ),
        data_type,
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
