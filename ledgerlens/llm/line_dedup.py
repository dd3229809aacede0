"""Reversible line deduplication: sharded cuckoo filters over exact reference tables.

A line index holds three tables. `references` has one row for each line key and
document that holds it; `counts` has each key's number of documents and the largest
id among them; `filters` has one cuckoo filter per shard of keys, which holds the
keys that enough documents share. Documents can be added and removed: the reference
rows change, only the touched keys are counted again, and the filters take or give up
the keys that cross the threshold. Removing what was added restores the index.

When documents are cleaned, those whose lines all miss the filters pass straight
through. Only the others meet the exact table, so false positives change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import BLANKS, stage

#: Keys a shard is planned for, fingerprints per bucket, and evictions tried per insertion.
SHARD_KEYS = 50_000
SLOTS = 4
MAX_KICKS = 200
#: Filters of up to this size together are broadcast; beyond it every long line meets the
#: exact table instead.
MAX_BROADCAST_BYTES = 64 << 20


class CuckooFilter:
    """Set of 64-bit hashes as 16-bit fingerprints, with removal.

    A fingerprint that finds no place is kept in an overflow list, so an insertion
    never fails and a removal always finds what was inserted.
    """

    def __init__(self, slots: np.ndarray, overflow: list[int]):
        self.slots, self.overflow = slots, overflow

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, (keys * 2 // SLOTS).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16), [])

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and both buckets of each hash."""
        mask = np.uint64(len(self.slots) - 1)
        mark = (hashes >> np.uint64(48) | np.uint64(1)).astype(np.uint64)
        first = hashes & mask
        return mark, first, first ^ (mark * np.uint64(0x5BD1E995) & mask)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, first, second = self.places(hashes)
        found = (self.slots[first] == mark[:, None]).any(axis=1) \
            | (self.slots[second] == mark[:, None]).any(axis=1)
        return found | np.isin(mark, self.overflow) if self.overflow else found

    def add(self, hashes: np.ndarray) -> None:
        top, turn = len(self.slots) - 1, 0
        for mark, *buckets in zip(*(x.tolist() for x in self.places(hashes)), strict=True):
            for bucket in buckets:
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
            else:
                bucket = buckets[0]
                for _ in range(MAX_KICKS):
                    turn = (turn + 1) % SLOTS
                    mark, self.slots[bucket, turn] = int(self.slots[bucket, turn]), mark
                    bucket ^= mark * 0x5BD1E995 & top
                    free = np.flatnonzero(self.slots[bucket] == 0)
                    if len(free):
                        self.slots[bucket, free[0]] = mark
                        break
                else:
                    self.overflow.append(mark)

    def remove(self, hashes: np.ndarray) -> None:
        for mark, *buckets in zip(*(x.tolist() for x in self.places(hashes)), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.slots[bucket] == mark)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break
            else:
                self.overflow.remove(mark)


@dataclass(frozen=True)
class LineIndex:
    """References (key, id), counts (key, n_docs, last_id) and filters (shard, slots, overflow)."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """Key of each line: 128-bit hash of the trimmed line with A-Z lower-cased; None if short."""
    found = []
    for line in text.split("\n"):
        line = line.strip(BLANKS)
        found.append(xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None)
    return found


def line_references(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(key, id), once for each long line key of a document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for k, text in enumerate(batch.column(1)):
                own = set(line_keys(text.as_py() or "", min_chars)) - {None}
                found += own
                rows += [k] * len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column(0).take(pa.array(rows, pa.int64()))],
                names=["key", "id"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(keys, f"key binary, id {kind}")


def count_references(references: DataFrame) -> DataFrame:
    """(key, n_docs, last_id) of a reference table."""
    return references.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("last_id"))


def shard_of(shards: int):
    """Shard of a key: its first four bytes modulo the number of shards."""
    return (F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long") % shards).cast("int")


def key_hashes(keys: list[bytes]) -> np.ndarray:
    """The last eight bytes of each key; the shard comes from the first."""
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)[:, 1]


FILTER_SCHEMA = "shard int, slots binary, overflow array<int>"


def _apply_changes(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after taking keys (step 1) and giving up keys (step -1)."""
    taken, given = (key_hashes(changes.key[changes.step == x].tolist()) for x in (1, -1))
    if len(old):
        slots = np.frombuffer(old.slots[0], np.uint16).reshape(-1, SLOTS).copy()
        cuckoo = CuckooFilter(slots, list(old.overflow[0]))
    else:
        cuckoo = CuckooFilter.sized_for(max(len(taken), SHARD_KEYS // 8))
    cuckoo.remove(given)
    cuckoo.add(taken)
    shard = old.shard[0] if len(old) else changes.shard[0]
    return pd.DataFrame({"shard": [shard], "slots": [cuckoo.slots.tobytes()],
                         "overflow": [cuckoo.overflow]})


def _update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int,
                    min_docs: int) -> DataFrame:
    """Filters after the counts of some keys went from `before` to `after`."""
    was, now = (x.filter(F.col("n_docs") >= min_docs).select("key") for x in (before, after))
    changes = now.join(was, "key", "left_anti").withColumn("step", F.lit(1)) \
        .unionByName(was.join(now, "key", "left_anti").withColumn("step", F.lit(-1))) \
        .withColumn("shard", shard_of(shards))
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")) \
        .applyInPandas(_apply_changes, FILTER_SCHEMA)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 40, min_docs: int = 5) -> LineIndex:
    """Index the lines of at least `min_chars` characters of a collection."""
    spark = docs.sparkSession
    references = stage(line_references(docs, id_col, text_col, min_chars), "line-references")
    counts = stage(count_references(references), "line-counts")
    shared = counts.filter(F.col("n_docs") >= min_docs).count()
    shards = max(1, -(-shared // SHARD_KEYS))
    filters = _update_filters(spark.createDataFrame([], FILTER_SCHEMA), counts.limit(0), counts,
                              shards, min_docs)
    return LineIndex(references, counts, stage(filters, "line-filters"), shards, min_chars, min_docs)


def _recount(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    references = stage(references, "line-references")
    before = index.counts.join(touched, "key", "left_semi")
    after = stage(count_references(references.join(touched, "key", "left_semi")), "line-recounts")
    counts = index.counts.join(touched, "key", "left_anti").unionByName(after)
    filters = _update_filters(index.filters, before, after, index.shards, index.min_docs)
    return replace(index, references=references, counts=stage(counts, "line-counts"),
                   filters=stage(filters, "line-filters"))


def add_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> LineIndex:
    """The index after adding documents whose ids it does not hold yet."""
    added = stage(line_references(docs, id_col, text_col, index.min_chars), "added-references")
    return _recount(index, index.references.unionByName(added), added.select("key").distinct())


def remove_documents(index: LineIndex, ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
    """The index after removing the documents with the given ids; unknown ids change nothing."""
    ids = ids.select(F.col(id_col).alias("id")).distinct()
    touched = stage(index.references.join(ids, "id", "left_semi").select("key").distinct(), "removed-keys")
    return _recount(index, index.references.join(ids, "id", "left_anti"), touched)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """(id, text, n_lines, n_dropped): the documents without their repeated lines.

    A line goes if its key is in at least `min_docs` documents of the index and a
    document with a larger id holds it too. A null or empty text has one empty line.
    Documents need not be in the index. Other columns of `docs` are ignored.
    """
    spark, min_chars = docs.sparkSession, index.min_chars
    kind = docs.schema[id_col].dataType.simpleString()
    size = index.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    shards, filters = index.shards, None
    if size <= MAX_BROADCAST_BYTES:
        filters = spark.sparkContext.broadcast(
            {row.shard: (bytes(row.slots), list(row.overflow)) for row in index.filters.toLocalIterator()})

    def load() -> dict[int, CuckooFilter]:
        return {k: CuckooFilter(np.frombuffer(slots, np.uint16).reshape(-1, SLOTS), overflow)
                for k, (slots, overflow) in filters.value.items()}

    def shared_keys(keys: list[bytes], held: dict[int, CuckooFilter] | None) -> np.ndarray:
        if held is None or not keys:
            return np.ones(len(keys), bool)
        shard = np.frombuffer(b"".join(keys), ">u4").reshape(-1, 4)[:, 0] % shards
        hashes, hit = key_hashes(keys), np.zeros(len(keys), bool)
        for k in np.unique(shard).tolist():
            if k in held:
                hit[shard == k] = held[k].contains(hashes[shard == k])
        return hit

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = load() if filters else None
        for batch in batches:
            keys, rows, lines = [], [], []
            for k, text in enumerate(batch.column(1)):
                own = line_keys(text.as_py(), min_chars)
                lines.append(len(own))
                own = [x for x in own if x]
                keys += own
                rows += [k] * len(own)
            hit = np.bincount(np.array(rows, np.int64), shared_keys(keys, held), batch.num_rows) > 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lines, pa.int64()), pa.array(hit)],
                                             names=["id", "text", "n_lines", "hit"])

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = load() if filters else None
        for batch in batches:
            yield batch.filter(pa.array(shared_keys(batch.column(0).to_pylist(), held)))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = [], []
            for text, gone in zip(batch.column(1), batch.column(3), strict=True):
                text, gone = text.as_py(), set(gone.as_py() or ())
                if gone:
                    lines = text.split("\n")
                    kept = [x for x, key in zip(lines, line_keys(text, min_chars), strict=True) if key not in gone]
                    texts.append("\n".join(kept))
                    dropped.append(len(lines) - len(kept))
                else:
                    texts.append(text)
                    dropped.append(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), batch.column(2), pa.array(dropped, pa.int64())],
                names=["id", "text", "n_lines", "n_dropped"])

    routed = docs.select(F.col(id_col).alias("id"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")) \
        .mapInArrow(route, f"id {kind}, text string, n_lines long, hit boolean")
    references = line_references(docs, id_col, text_col, min_chars)
    gone = references.mapInArrow(keep_shared, f"key binary, id {kind}") \
        .join(index.counts.filter(F.col("n_docs") >= index.min_docs), "key") \
        .filter(F.col("id") < F.col("last_id")).groupBy("id").agg(F.collect_list("key").alias("gone"))
    straight = routed.filter("not hit").select("id", "text", "n_lines", F.lit(0).cast("long").alias("n_dropped"))
    cleaned = routed.filter("hit").drop("hit").join(gone, "id", "left") \
        .mapInArrow(drop, f"id {kind}, text string, n_lines long, n_dropped long")
    return straight.unionByName(cleaned).withColumnRenamed("id", id_col)
