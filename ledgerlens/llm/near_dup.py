"""Near-duplicate detection: MinHash signatures joined by a multi-index on chunks.

A text's set of word shingles becomes a signature of SYMBOLS 16-bit MinHash symbols.
Two signatures that differ in at most r symbols, cut into m chunks with r < m * 2,
agree in some chunk up to one symbol (pigeonhole). So each chunk is indexed once for
every symbol it may miss, and all pairs within distance r meet under some key.

Links are confirmed on the full shingle sets. Texts with equal sets are one class from
the start. In each bucket every member is first compared with one pivot alone, in a few
rounds with other pivots, and only while the two are in different components. So a group of
copies costs as many comparisons as it has members. What is still apart in a shared bucket
is settled by the prefix filter: two sets can only reach the similarity if they share one of
their rarest shingles. Texts that do are compared in blocks, many at once, by matrix products,
so a large group of texts that are alike but not enough never becomes rows of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.shared import stage

SYMBOLS = 64
#: Chance at most that a pair exactly at the threshold lies beyond the signature distance.
MISS = 1e-4
#: Rounds of comparisons with pivots, and the pivots that a bucket's keys draw from in each.
ROUNDS, PIVOTS = 2, 4
#: Members in a block of a bucket, values in one step of its matrix product, and hashes kept of a set.
BLOCK, COLUMNS, PRINTS = 512, 2048, 1024
#: Up to this many ids (8 bytes each) select their texts by a broadcast, more by a shuffle.
BROADCAST_IDS = 1_000_000

_random = np.random.default_rng(20_240_229)
FACTORS = _random.integers(0, 1 << 63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
KEY_FACTORS = _random.integers(0, 1 << 63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of so many words.

    A-Z is lower-cased and ASCII white space separates words. A text with fewer words is
    one shingle as a whole; one without words has none.
    """
    tokens = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(hashes))
    if not size:
        return hashes
    found = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        found = (found ^ found >> np.uint64(29)) * STEP + hashes[k:len(hashes) - size + 1 + k]
    return np.unique(found)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash symbols of a non-empty set."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 8192):
        np.minimum(least, (shingles[at:at + 8192, None] * FACTORS).min(axis=0), out=least)
    return ((least ^ least >> np.uint64(31)) * STEP >> np.uint64(48)).astype(np.uint16)


def distance_bound(similarity: float) -> int:
    """Symbols in which signatures may differ, so that a pair at the threshold is missed with chance MISS."""
    chance, bound = 1.0, -1
    while chance > MISS:
        bound += 1
        chance -= comb(SYMBOLS, bound) * (1 - similarity) ** bound * similarity ** (SYMBOLS - bound)
    return bound


def chunk_keys(signatures: np.ndarray, bound: int) -> np.ndarray:
    """Keys of each signature: every chunk, once for each of its symbols left out."""
    chunks = np.array_split(np.arange(SYMBOLS), (bound + 2) // 2)
    symbols = signatures.astype(np.uint64) + np.uint64(1)
    parts = (symbols ^ symbols << np.uint64(23)) * KEY_FACTORS
    keys = []
    for chunk in chunks:
        whole = parts[:, chunk].sum(axis=1, dtype=np.uint64)
        keys += [(whole - parts[:, k]) * STEP + np.uint64(k) for k in chunk]
    return np.stack(keys, axis=1).view(np.int64)


def shingle_classes(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, n_shingles, class, signature); texts with equal sets share the class digest."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, signatures = [], [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py(), words)
                sizes.append(len(own))
                classes.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                signatures.append(signature(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                 pa.array(signatures, pa.binary())], names=["id", "n_shingles", "class", "signature"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")) \
        .mapInArrow(describe, f"id {kind}, n_shingles long, class binary, signature binary")


def bucket_members(representatives: DataFrame, bound: int) -> DataFrame:
    """(key, id) for every id of the keys that several ids share."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = chunk_keys(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16)
                                   .reshape(-1, SYMBOLS), bound)
                rows = np.repeat(np.arange(batch.num_rows), found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), batch.column(0).take(pa.array(rows))],
                                                 names=["key", "id"])

    kind = representatives.schema["id"].dataType.simpleString()
    indexed = representatives.select("id", "signature").mapInArrow(keys, f"key long, id {kind}")
    shared = indexed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
        .filter("first < last").select("key")
    return indexed.join(shared, "key")


def with_components(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """(key, id, component) of the buckets that hold more than one component."""
    if found is None:
        return members.withColumn("component", F.col("id"))
    labelled = members.select("key", "id").join(found, "id", "left") \
        .select("key", "id", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")) \
        .filter("first < last").select("key")
    return labelled.join(mixed, "key")


def pivot_pairs(members: DataFrame, turn: int) -> DataFrame:
    """(a, b): every member with its bucket's pivot, where their components differ.

    The pivot is the member that a hash puts first; another hash for each turn and each
    of PIVOTS groups of keys gives an id several pivots to meet.
    """
    order = F.xxhash64("id", F.pmod("key", F.lit(PIVOTS)), F.lit(turn)) if turn else F.col("id")
    pivots = members.groupBy("key").agg(F.min(F.struct(order.alias("order"), "id", "component")).alias("pivot"))
    return members.join(pivots, "key").filter("component != pivot.component") \
        .select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct()


def texts_of(ids: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text) of the documents with some ids."""
    ids = stage(ids.select("id").distinct(), "wanted-ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .join(ids, "id", "left_semi")


def rare_shingles(texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """(key, id): of each text's n shingles the n - ceil(similarity * n) + 1 rarest that others share.

    Two sets that reach the similarity have one of these in common.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = [shingle_set(text.as_py(), words) for text in part.column(1)]
                rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)),
                                                  part.column(0).take(pa.array(rows))], names=["key", "id"])

    listed = stage(texts.mapInArrow(split, f"key long, id {kind}"), "paired-shingles")
    often = listed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    percent, size = round(similarity * 100), F.count(F.lit(1)).over(Window.partitionBy("id"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "key"))
    return listed.join(often, "key").withColumn("place", place).withColumn("size", size) \
        .filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1) \
        .filter("n > 1").select("key", "id")


def fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """(id, level, prints): 32-bit hashes of each text's shingles, every 2^level-th of a large set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels, prints = [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py(), words).astype(np.uint32)
                levels.append(max(0, (len(own) - 1) // PRINTS).bit_length())
                prints.append(own[own & np.uint32((1 << levels[-1]) - 1) == 0].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(levels, pa.int32()), pa.array(prints, pa.binary())],
                names=["id", "level", "prints"])

    return texts.mapInArrow(describe, f"id {texts.schema['id'].dataType.simpleString()}, level int, prints binary")


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of values that each left set shares with each right one."""
    values = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(values), COLUMNS):
        part = values[first:first + COLUMNS]
        sides = []
        for sets in (left, right):
            flat = np.concatenate(sets)
            at = np.minimum(np.searchsorted(part, flat), len(part) - 1)
            hit = part[at] == flat
            side = np.zeros((len(sets), len(part)), np.float32)
            side[np.repeat(np.arange(len(sets)), [len(x) for x in sets])[hit], at[hit]] = 1
            sides.append(side)
        counts += sides[0] @ sides[1].T
    return counts


def alike(left: list[tuple], right: list[tuple], similarity: float) -> Iterator[tuple]:
    """Ids of the (id, component, level, prints) on both sides that may reach the similarity.

    Only members of different components count. Sets of different levels are thinned to the
    higher one. The margin covers hash collisions and, for thinned sets, four standard errors.
    """
    for level in {row[2] for row in left + right}:
        sides = [[(*row[:3], row[3][row[3] & np.uint32((1 << level) - 1) == 0]) for row in side if row[2] <= level]
                 for side in (left, right)]
        if not all(sides):
            continue
        common = common_counts(*([row[3] for row in side] for side in sides))
        sizes = [np.array([len(row[3]) for row in side]) for side in sides]
        union = sizes[0][:, None] + sizes[1] - common
        margin = 4 * np.sqrt(similarity * (1 - similarity) * union) if level else 0
        for a, b in np.argwhere(common + 1 + margin >= similarity * union):
            one, other = sides[0][a], sides[1][b]
            if one[1] != other[1] and level in (one[2], other[2]):
                yield min(one[0], other[0]), max(one[0], other[0])


def remaining_pairs(members: DataFrame, prints: DataFrame, similarity: float) -> DataFrame:
    """(a, b): members of a bucket in different components that may reach the similarity.

    A bucket is cut into blocks of about BLOCK members, and each pair of blocks is one
    matrix product in one task. So a large bucket is spread over many tasks, and only
    pairs that are alike become rows.
    """
    kind = members.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns), strict=True))
        for (_, low, high), group in groupby(rows, key=lambda row: row[:3]):
            sides: dict[int, list[tuple]] = {low: [], high: []}
            for row in group:
                sides[row[3]].append((*row[4:7], np.frombuffer(row[7], np.uint32)))
            if found := set(alike(sides[low], sides[high], similarity)):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names=["a", "b"])

    blocks = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return members.join(blocks, "key").select("key", "id", "component", block.alias("block"), other.alias("other")) \
        .join(prints, "id") \
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "id", "component", "level", "prints") \
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high") \
        .mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def confirmed_links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, id_col: str,
                    text_col: str, words: int, similarity: float, bound: int) -> DataFrame:
    """Pairs (a, b) within the signature distance whose full sets reach the similarity."""
    percent = round(similarity * 100)
    kind = classes.schema["id"].dataType.simpleString()

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16)
                               .reshape(-1, SYMBOLS) for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((left != right).sum(axis=1) <= bound))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)
        for batch in batches:
            good = []
            for a, left, right in zip(batch.column(0), batch.column(2), batch.column(3), strict=True):
                if last[0] != a.as_py():
                    last = a.as_py(), shingle_set(left.as_py(), words)
                other = shingle_set(right.as_py(), words)
                common = len(np.intersect1d(last[1], other, assume_unique=True))
                good.append(100 * common >= percent * (len(last[1]) + len(other) - common))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    def both(pairs: DataFrame, values: DataFrame, value: str) -> DataFrame:
        left = values.select(F.col("id").alias("a"), F.col(value).alias("left"))
        right = values.select(F.col("id").alias("b"), F.col(value).alias("right"))
        return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")

    close = stage(both(pairs, classes, "signature").mapInArrow(near, f"a {kind}, b {kind}"), "close-pairs")
    ids = close.select(F.explode(F.array("a", "b")).alias("id"))
    texts = texts_of(ids, docs, id_col, text_col)
    return both(close, stage(texts, "paired-texts"), "text").mapInArrow(confirm, f"a {kind}, b {kind}")


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches, by star contraction.

    Every pass hangs each id's larger neighbours on its smallest one, then each id with
    its smaller neighbours, until nothing changes; the number of passes grows with the
    logarithm of the longest path.
    """
    edges, before = links.select("a", "b").filter("a != b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stage(large.filter("a != b").distinct(), "large-stars")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(least.select("a", F.col("least").alias("b")))
        edges = stage(small.filter("a != b").distinct(), "small-stars")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets have at least this Jaccard similarity
    (in whole percent); component_id is the smallest id that links reach, and that
    document is kept. Null and empty texts have no shingles and are linked with nothing.
    An empty table gives an empty result. Other columns of `docs` are ignored.
    """
    bound = distance_bound(similarity)
    described = stage(shingle_classes(docs, id_col, text_col, words), "shingle-classes")
    classes = stage(described.filter("class is not null").groupBy("class")
                    .agg(F.min("id").alias("id"), F.min("signature").alias("signature")), "shingle-sets")
    members = stage(with_components(bucket_members(classes, bound), None), "bucket-members")
    links, found = None, None
    for turn in range(ROUNDS + 1):
        if turn == ROUNDS:
            rare = rare_shingles(texts_of(members, docs, id_col, text_col), words, similarity)
            members = stage(with_components(rare, found), "rare-shingles")
            prints = stage(fingerprints(texts_of(members, docs, id_col, text_col), words), "fingerprints")
            pairs = stage(remaining_pairs(members, prints, similarity), "remaining-pairs")
        else:
            pairs = pivot_pairs(members, turn)
        new = stage(confirmed_links(pairs, classes, docs, id_col, text_col, words, similarity, bound), "links")
        links = links.unionByName(new) if links else new
        found = components(links)
        if turn < ROUNDS:
            members = stage(with_components(members, found), "bucket-members")

    first = classes.select("class", F.col("id").alias("first")) \
        .join(found.withColumnRenamed("id", "first"), "first", "left") \
        .select("class", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return described.drop("signature").join(first, "class", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
