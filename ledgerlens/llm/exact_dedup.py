"""Exact deduplication: a two-pass Bloom filter decides which rows need a shuffle.

Pass one sets every text's bits in two bit planes, "set once" and "set again".
A text whose bits are not all in the second plane occurs once in the corpus; its
row needs no partner and passes straight through. Only the rest is grouped, by a
SHA-256 digest, so false positives of the filter cost time but never change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stage

#: Bits of the filter per row, and how many of them a text sets.
BITS_PER_ROW = 16
HASHES = 3
#: Largest filter, as a power of two: 2^28 bits are 32 MiB, the most that is broadcast.
#: Beyond 17 million rows more single texts pass as "possibly repeated" and are grouped too.
MAX_FILTER_POWER = 28
#: Bits in one row of the filter's table, as a power of two.
SEGMENT_POWER = 20


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, SHA-256 of the text with A-Z lower-cased); a null text counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column(1), "")).cast(pa.binary())
            digests = [hashlib.sha256(memoryview(x.as_buffer())).digest() for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary())], names=["id", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(digest, f"id {kind}, digest binary")


def bit_positions(digests: pa.Array, power: int) -> np.ndarray:
    """The HASHES bit positions of each digest in a filter of 2^power bits, one row each."""
    if not len(digests):
        return np.zeros((0, HASHES), np.int64)
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)[:, :HASHES]
    return (words & np.uint64((1 << power) - 1)).astype(np.int64)


def repeated_bits(digests: DataFrame, power: int) -> np.ndarray:
    """The filter's second plane: bits that at least two rows set, as packed bytes."""
    segment_power = min(SEGMENT_POWER, power)
    size = 1 << segment_power - 3

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros((2, 1 << power - 3), np.uint8)
        for batch in batches:
            bits, times = np.unique(bit_positions(batch.column(0), power), return_counts=True)
            at, mask = bits >> 3, np.left_shift(1, bits & 7).astype(np.uint8)
            twice = (times > 1) | (once[at] & mask > 0)
            np.bitwise_or.at(again, at[twice], mask[twice])
            np.bitwise_or.at(once, at, mask)
        for k in np.flatnonzero(once.reshape(-1, size).any(axis=1)):
            part = slice(k * size, (k + 1) * size)
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array([k], pa.int32()), "once": [once[part].tobytes()],
                 "again": [again[part].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, again = (np.frombuffer(row[x], np.uint8) for x in ("once", "again"))
                mine = planes.setdefault(row["segment"], np.zeros((2, size), np.uint8))
                mine[1] |= again | (mine[0] & once)
                mine[0] |= once
        for k, (_, again) in planes.items():
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array([k], pa.int32()), "again": [again.tobytes()]})

    merged = digests.select("digest").mapInArrow(mark, "segment int, once binary, again binary") \
        .repartition("segment").mapInArrow(merge, "segment int, again binary")
    plane = np.zeros(1 << power - 3, np.uint8)
    for row in merged.toLocalIterator():
        plane[row.segment * size:(row.segment + 1) * size] = np.frombuffer(row.again, np.uint8)
    return plane


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, digest.

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty. The row with the largest id of a group stays. An empty table gives an
    empty result. Other columns of `docs` are ignored.
    """
    digests = stage(text_digests(docs, id_col, text_col), "text-digests")
    rows = digests.count()
    power = min(max(16, (rows * BITS_PER_ROW).bit_length()), MAX_FILTER_POWER)
    plane = digests.sparkSession.sparkContext.broadcast(repeated_bits(digests, power))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = plane.value
        for batch in batches:
            at = bit_positions(batch.column(1), power)
            hit = (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit)],
                                             names=["id", "digest", "maybe"])

    kind = digests.schema["id"].dataType.simpleString()
    # Written once, as three branches read it; they then need no Python workers beside their joins.
    tested = stage(digests.mapInArrow(test, f"id {kind}, digest binary, maybe boolean"), "tested-digests")
    maybe = tested.filter("maybe").select("id", "digest")
    groups = maybe.groupBy("digest").agg(F.max("id").alias("keep_id"),
                                         F.count(F.lit(1)).alias("group_size"))
    single = tested.filter("not maybe").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    grouped = maybe.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    return single.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
