"""SentencePiece encoding with corpus-wide chunk deduplication, and decoding.

A chunk is a run of whitespace markers plus the following word. As long as no piece in the model
spans a word and the next marker, a text's token IDs are the concatenation of its chunks' token IDs.
Each distinct chunk in the corpus is therefore tokenized exactly once:

1. Each block of texts deduplicates its chunks and hash-partitions them into bucket requests.
2. Each bucket, one partition of the distinct-chunk table, tokenizes its chunks and emits responses.
3. Responses are cogrouped with the block's layout, which stores the chunk index at each position.

Blocks and buckets exchange compressed messages, so words are never exploded into rows, and even
the most frequent word is sent to its bucket only once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from scorelake.errors import ScorelakeError
from scorelake.llm import arrays
from scorelake.llm.frames import (
    MAX_TASKS,
    MEGABYTE,
    BoundedBroadcast,
    text_or_empty,
    total_bytes,
)
from scorelake.llm.piece_model import WHITESPACE_MARKER, PieceModel
from scorelake.operators.columns import column
from scorelake.runtime import task_count

BLOCK_BYTES = 8 * MEGABYTE
_MESSAGE_SCHEMA = "block long, bucket int, lengths binary, content binary"
_LAYOUT_SCHEMA = (
    "block long, rows binary, n_chunks binary, chunk_nos binary, buckets binary"
)
# Blocks are hash-partitioned, so using more tasks than blocks means few tasks get multiple blocks.
_TASKS_PER_BLOCK = 2
_CHUNKS_PER_CALL = 20_000
_POSITIONS_PER_BATCH = 200_000


class _ChunkedBlock(NamedTuple):
    """Texts dictionary-encoded as indices into distinct ``chunks``, each assigned to a bucket."""

    name: int
    rows: pa.Table
    n_chunks: np.ndarray
    chunk_nos: np.ndarray
    chunks: pa.Array
    buckets: np.ndarray


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    text: str = "text",
    add_end: bool = True,
    decode_as: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the text column with token ``ids`` identical to SentencePiece's own encoding.

    If ``decode_as`` is set, the IDs are decoded in the same pass into a column with that name.
    Null text is treated as empty, and empty text yields only the EOS ID (if ``add_end`` is set).
    All other columns pass through, including nulls and duplicate rows, unless an output column has
    the same name. Empty input gives empty output. Raises ``ScorelakeError`` if the model normalizes
    text or has pieces that cross whitespace markers.
    """
    _require_chunkable(model)
    spark = docs.sparkSession
    broadcast_model = BoundedBroadcast(spark, model)
    eos_ids = [model.processor().eos_id()] if add_end else []
    n_buckets = task_count(
        spark, total_bytes(docs, text), block_bytes // 8, block_bytes
    )
    new_fields = StructType().add("ids", ArrayType(IntegerType()))
    if decode_as:
        new_fields.add(decode_as, StringType())
    passthrough_names = docs.drop(text, *new_fields.names).columns
    normalized_text = F.replace(
        text_or_empty(text), F.lit(WHITESPACE_MARKER), F.lit(" ")
    )
    prefixed_text = F.when(
        column(text) != "", F.concat(F.lit(" "), normalized_text)
    ).otherwise("")
    passthrough_cols = [
        column(name).alias(f"column_{i}") for i, name in enumerate(passthrough_names)
    ]
    texts = docs.select(*passthrough_cols, prefixed_text.cast("binary").alias("text"))
    # Sort deterministically so that both passes, and any task retry, produce the same blocks.
    texts = texts.sortWithinPartitions(F.xxhash64("text"), "text")
    schema = StructType([*texts.schema[:-1], *new_fields])

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(_build_requests, _blocks(batches, block_bytes, n_buckets))
        )

    def emit_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_serialize_layout, _blocks(batches, block_bytes, n_buckets))

    def tokenize(requests: pa.Table) -> pa.Table:
        return _tokenize_bucket(requests, broadcast_model.load())

    def assemble(layouts: pa.Table, responses: pa.Table) -> pa.Table:
        encoded = _assemble_token_ids(layouts, responses, eos_ids)
        if not decode_as:
            return encoded
        decoded = _decode(encoded["ids"], broadcast_model.load().processor())
        return encoded.append_column(decode_as, decoded)

    requests = texts.mapInArrow(emit_requests, _MESSAGE_SCHEMA)
    requests = requests.repartitionById(min(n_buckets, MAX_TASKS), "bucket")
    responses = requests.groupBy("bucket").applyInArrow(tokenize, _MESSAGE_SCHEMA)
    layouts, responses = (
        df.repartition(min(_TASKS_PER_BLOCK * n_buckets, MAX_TASKS), "block").groupBy(
            "block"
        )
        for df in (texts.mapInArrow(emit_layouts, _LAYOUT_SCHEMA), responses)
    )
    return (
        layouts.cogroup(responses)
        .applyInArrow(assemble, schema)
        .toDF(*passthrough_names, *new_fields.names)
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode token IDs with SentencePiece. Null arrays return null, and null IDs are skipped."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        return (_decode(batch, processor) for batch in batches)

    return decode(ids)


def _decode(
    ids: pa.Array | pa.ChunkedArray, processor: SentencePieceProcessor
) -> pa.Array:
    def decode_row(row: pa.ListScalar) -> str | None:
        if not row.is_valid:
            return None
        return processor.decode(row.values.drop_null().to_numpy().tolist()) or ""

    texts = pa.array(map(decode_row, ids), pa.string(), size=len(ids))
    arrays.release_memory()
    return texts


def _require_chunkable(model: PieceModel) -> None:
    sample = " A  \N{LATIN SMALL LIGATURE FI}\t\N{NO-BREAK SPACE}\n "
    if model.processor().normalize(sample) != f" {sample}".replace(
        " ", WHITESPACE_MARKER
    ):
        raise ScorelakeError(
            "the model must leave text as it is, apart from a leading marker"
        )
    for piece in model.text_pieces():
        if " " in piece.lstrip(" "):
            raise ScorelakeError(
                f"the model's piece {piece!r} crosses a white space marker"
            )


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, n_buckets: int
) -> Iterator[_ChunkedBlock]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, rows in enumerate(
        arrays.iter_text_blocks(batches, block_bytes), first_block_id
    ):
        yield _dictionary_encode_chunks(rows, block_id, n_buckets)


def _dictionary_encode_chunks(
    rows: pa.Table, block_id: int, n_buckets: int
) -> _ChunkedBlock:
    data, offsets = arrays.unpack(rows["text"])
    is_marker = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] > is_marker[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    dict_encoded = arrays.pack(data, bounds).dictionary_encode()
    arrays.release_memory()
    content, chunk_offsets = arrays.unpack(dict_encoded.dictionary)
    hashes = arrays.hash_spans(content, chunk_offsets[:-1], np.diff(chunk_offsets))
    return _ChunkedBlock(
        # Include the chunk hashes in the block key so that responses only match their own layout.
        xxhash.xxh64_intdigest(hashes, block_id) >> 1,
        rows.drop_columns("text"),
        np.diff(np.searchsorted(bounds, offsets.astype(np.int32))),
        dict_encoded.indices.to_numpy(),
        dict_encoded.dictionary,
        (hashes % np.uint64(n_buckets)).astype(np.int32),
    )


def _build_requests(block: _ChunkedBlock) -> list[pa.RecordBatch]:
    order = np.argsort(block.buckets, kind="stable")
    bounds = arrays.run_offsets(block.buckets[order])
    buckets = block.buckets[order[bounds[:-1]]]
    content, offsets = arrays.unpack(block.chunks.take(order))
    block_keys = np.full(len(buckets), block.name)
    return _pack_messages(block_keys, buckets, bounds, content, offsets).to_batches()


def _serialize_layout(block: _ChunkedBlock) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, block.rows.schema, options=options) as writer:
        writer.write_table(block.rows)
    return pa.record_batch(
        {
            "block": [block.name],
            "rows": [sink.getvalue().to_pybytes()],
            "n_chunks": [_compress(block.n_chunks.astype(np.int32))],
            "chunk_nos": [_compress(block.chunk_nos)],
            "buckets": [_compress(block.buckets)],
        }
    )


def _tokenize_bucket(requests: pa.Table, model: PieceModel) -> pa.Table:
    """Tokenize a bucket's distinct chunks and return one response per request, in chunk order."""
    bounds, content, offsets = _unpack_messages(requests, np.uint8)
    dict_encoded = arrays.pack(content, offsets).dictionary_encode()
    processor = model.processor()
    # SentencePiece prepends the chunk's leading marker itself, unless the rest of the chunk is empty.
    marker_ids = [processor.piece_to_id(WHITESPACE_MARKER)]
    id_batches = []
    for start in range(0, len(dict_encoded.dictionary), _CHUNKS_PER_CALL):
        chunks = dict_encoded.dictionary[start : start + _CHUNKS_PER_CALL].to_pylist()
        encoded = processor.encode([chunk[1:] for chunk in chunks], num_threads=1)
        id_batches.append(
            pa.array([ids or marker_ids for ids in encoded], pa.list_(pa.int32()))
        )
    ids = pa.concat_arrays(id_batches).take(dict_encoded.indices)
    arrays.release_memory()
    return _pack_messages(
        requests["block"],
        requests["bucket"],
        bounds,
        ids.values.to_numpy(),
        ids.offsets.to_numpy(),
    )


def _assemble_token_ids(
    layouts: pa.Table, responses: pa.Table, eos_ids: list[int]
) -> pa.Table:
    """Build the token IDs of each text in a block by concatenating its chunks' IDs in layout order."""
    _, ids, offsets = _unpack_messages(responses.sort_by("bucket"), np.int32)
    layout = layouts.to_pylist()
    if (
        len(layout) != 1
        or len(buckets := _decompress(layout[0]["buckets"])) != len(offsets) - 1
    ):
        raise ScorelakeError(
            "the texts changed between two reads; store them before encoding"
        )
    # Treat the EOS IDs as one extra chunk appended to every text.
    response_indices = np.full(len(buckets) + 1, len(buckets))
    response_indices[np.argsort(buckets, kind="stable")] = np.arange(len(buckets))
    ids = np.append(ids, np.array(eos_ids, np.int32))
    starts = offsets[response_indices]
    lengths = np.diff(offsets, append=len(ids))[response_indices]
    n_chunks = _decompress(layout[0]["n_chunks"])
    chunk_indices = np.insert(
        _decompress(layout[0]["chunk_nos"]), np.cumsum(n_chunks), len(buckets)
    )
    text_bounds = arrays.lengths_to_offsets(n_chunks + 1)
    encoded = []
    for batch_slice in arrays.slice_by_size(n_chunks + 1, _POSITIONS_PER_BATCH):
        bounds = text_bounds[batch_slice.start : batch_slice.stop + 1]
        batch_chunks = chunk_indices[bounds[0] : bounds[-1]]
        id_bounds = arrays.lengths_to_offsets(lengths[batch_chunks])[bounds - bounds[0]]
        values = ids[arrays.ranges(starts[batch_chunks], lengths[batch_chunks])]
        encoded.append(
            pa.ListArray.from_arrays(pa.array(id_bounds, pa.int32()), values)
        )
    rows = pa.ipc.open_stream(layout[0]["rows"]).read_all()
    return pa.table(
        [*rows.columns, pa.chunked_array(encoded)], [*rows.column_names, "ids"]
    )


def _pack_messages(
    block_keys: np.ndarray | pa.ChunkedArray,
    buckets: np.ndarray | pa.ChunkedArray,
    bounds: np.ndarray,
    content: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Pack a ragged array into compressed messages, one per pair of consecutive ``bounds``."""
    lengths = np.diff(offsets).astype(np.int32)
    spans = list(zip(bounds[:-1], bounds[1:]))
    payloads = (content[offsets[start] : offsets[stop]] for start, stop in spans)
    return pa.table(
        {
            "block": block_keys,
            "bucket": buckets,
            "lengths": pa.array(
                [_compress(lengths[slice(*span)]) for span in spans], pa.binary()
            ),
            "content": pa.array(map(_compress, payloads), pa.binary()),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Invert `_pack_messages`, returning ``bounds``, ``content`` and ``offsets``."""
    lengths = [_decompress(value) for value in messages["lengths"].to_pylist()]
    content = [_decompress(value, dtype) for value in messages["content"].to_pylist()]
    return (
        arrays.lengths_to_offsets(np.array([len(part) for part in lengths], np.int64)),
        np.concatenate([np.empty(0, dtype), *content]),
        arrays.lengths_to_offsets(np.concatenate([np.empty(0, np.int32), *lengths])),
    )


def _compress(values: np.ndarray) -> bytes:
    """Compress with zstd after a byte shuffle, which improves the ratio for small integers."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def _decompress(compressed: bytes, dtype: DTypeLike = np.int32) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)
