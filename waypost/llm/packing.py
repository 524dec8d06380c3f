"""Pack documents into training sequences, ordered along a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import sanitised_text
from waypost.llm.curves import SKETCH_LENGTH, Curve, sketch_documents, sketch_moments
from waypost.llm.shipping import ship_library
from waypost.llm.tokenising import Vocabulary
from waypost.operators.joins import fits_broadcast_row_limit
from waypost.operators.ranking import with_prefix_sum
from waypost.scratch import write_and_reread
from waypost.workspace import make_temp_path, pin, checkpoint_with_count

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODED_SCHEMA = "doc_id bigint, text_hash bigint, sketch binary, doc_tokens bigint, compressed_ids binary"
PIECE_NUMERIC_COLUMNS = (
    "doc_id",
    "doc_tokens",
    "curve_key",
    "start",
    "length",
    "sequence_id",
    "offset",
)
PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(PIECE_NUMERIC_COLUMNS, pa.int64()), "ids": pa.binary()}
)
DOCUMENTS_PER_BATCH = 1024


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Concatenate the documents' token ids in Hilbert curve order and split them every ``sequence_length`` tokens.

    Each sequence holds similar documents, and only the final one needs padding. Returns one row per
    piece: ``doc_id``, ``doc_tokens``, ``curve_key``, the piece's ``start`` in its document, its ``length``,
    its ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian uint32 values.

    Each document ends with ``eos_id``, which is the only token of a null or empty text; a long document
    spans multiple sequences. Ties on the curve key are broken by id (nulls first) and then by text hash,
    which also spreads a large group of duplicates across the sort's range partitions. Duplicate rows are
    each packed separately. Other columns are not read.

    Texts are tokenised once and written to a table in the shared directory, from which the result is
    read. Only keys and lengths are sorted.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), sanitised_text().alias("text")
    )
    encoded = texts.mapInArrow(
        lambda batches: _encode(batches, vocabulary, eos_id, seed), ENCODED_SCHEMA
    )
    # Materialise the row ids so that a task retry cannot change them.
    numbered = encoded.withColumn("row", F.monotonically_increasing_id())
    encoded = write_and_reread(numbered, make_temp_path(docs.sparkSession, "token-ids"))
    keyed = pin(_with_curve_keys(encoded.drop("compressed_ids"), dimensions))
    with_positions = with_prefix_sum(
        keyed, ["curve_key", "doc_id", "text_hash", "row"], "doc_tokens", "position"
    )
    positions, n_docs = checkpoint_with_count(
        with_positions.select("row", "curve_key", "position")
    )
    payloads = encoded.drop("text_hash", "sketch")
    joined = payloads.join(
        positions.hint(
            "broadcast" if fits_broadcast_row_limit(n_docs) else "shuffle_hash"
        ),
        "row",
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in PIECE_NUMERIC_COLUMNS), "ids binary"]
    )
    return joined.mapInArrow(
        lambda batches: _split_batches(batches, sequence_length), schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _with_curve_keys(sketched: DataFrame, dimensions: int) -> DataFrame:
    """Fit a curve to all sketches and replace each ``sketch`` with its ``curve_key``."""
    moments = np.zeros((SKETCH_LENGTH + 1, SKETCH_LENGTH + 1))
    partial_sums = sketched.select("sketch").mapInArrow(
        _sum_moments, "cell bigint, total bigint"
    )
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    curve = Curve.fitted_to(moments, dimensions)

    @F.arrow_udf("bigint")
    def curve_key(sketches: pa.Array) -> pa.Array:
        return pa.array(curve.keys(_unpack_sketches(sketches)))

    return sketched.withColumn("curve_key", curve_key("sketch")).drop("sketch")


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.ravel(
        sum(sketch_moments(_unpack_sketches(batch["sketch"])) for batch in batches)
    )
    yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _unpack_sketches(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.int8).reshape(
        -1, SKETCH_LENGTH
    )


def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, eos_id: int, seed: int
) -> Iterator[pa.RecordBatch]:
    # Compress ids per document so that they stay small in a shuffle as well as on disk.
    compress = zstandard.ZstdCompressor(level=1).compress
    eos = np.array([eos_id], TOKEN_ID_DTYPE)
    for batch in batches:
        row_offset = 0
        for ids, counts in vocabulary.encode(batch["text"]):
            documents = np.split(ids, np.cumsum(counts)[:-1])
            compressed = [
                compress(
                    _to_byte_planes(np.concatenate([doc, eos], dtype=TOKEN_ID_DTYPE))
                )
                for doc in documents
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(counts)),
                    "text_hash": batch["text_hash"].slice(row_offset, len(counts)),
                    "sketch": pa.array(
                        map(bytes, sketch_documents(ids, counts, seed)), pa.binary()
                    ),
                    "doc_tokens": counts + 1,
                    "compressed_ids": pa.array(compressed, pa.binary()),
                }
            )
            row_offset += len(counts)


def _to_byte_planes(ids: np.ndarray) -> bytes:
    """Transpose ids into byte planes, least significant first. The high planes are zeros and compress well."""
    return ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T.tobytes()


def _split_batches(
    batches: Iterator[pa.RecordBatch], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_offset in range(0, len(batch), DOCUMENTS_PER_BATCH):
            pieces = []
            for document in batch.slice(row_offset, DOCUMENTS_PER_BATCH).to_pylist():
                planes = np.frombuffer(decompress(document["compressed_ids"]), np.uint8)
                pieces += _split_document(
                    document,
                    planes.reshape(TOKEN_ID_DTYPE.itemsize, -1).T,
                    sequence_length,
                )
            yield pa.RecordBatch.from_pylist(pieces, PIECE_SCHEMA)


def _split_document(
    document: dict, id_bytes: np.ndarray, sequence_length: int
) -> Iterator[dict]:
    start = 0
    while start < len(id_bytes):
        sequence_id, offset = divmod(document["position"] + start, sequence_length)
        ids = id_bytes[start : start + sequence_length - offset]
        piece_metadata = {
            "start": start,
            "length": len(ids),
            "sequence_id": sequence_id,
            "offset": offset,
        }
        yield document | piece_metadata | {"ids": ids.tobytes()}
        start += len(ids)
