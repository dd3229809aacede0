"""Language-model scores of texts from a lattice over all subword segmentations.

The vocabulary is that of a public tokenizer. Its ranks give the first unigram scores,
which expectation maximisation fits to the distinct words of the training texts. A
word's probability is the sum over all its segmentations, found by a forward recursion
in log space. Words met in training have one more arc, the word as a whole, weighted by
its own count; absolute discounting shares the mass between that arc and the pieces.

Texts are read once and kept as blocks: token numbers per document and the block's
distinct words. Word counts and word scores are then joined to the distinct words of a
block, not to its tokens, so frequent words cost one row per block.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stage

#: Text gathered in a block; passes of expectation maximisation.
BLOCK_BYTES = 6 << 20
PASSES = 3
#: Taken from each word's count and given to the subword lattice.
DISCOUNT = 0.75
#: The token behind every text. White space can't occur in a word.
END = b"\n"

BASE = 0x9E3779B97F4A7C15
BLOCK_SCHEMA = "block string, ids array<{0}>, lengths array<int>, tokens binary, words array<binary>, train array<int>"


class PieceLattice:
    """Pieces in sorted hash arrays with their natural-log scores."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        hashes = np.array([self.hash_of(x) for x in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.order, self.scores = hashes[order], order, scores
        self.longest = max(map(len, pieces))

    @staticmethod
    def hash_of(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * BASE + byte + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    def arcs(self, words: list[bytes]) -> list[np.ndarray]:
        """For each piece length, the piece (or -1) at every position of equally long words."""
        size = len(words[0])
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(-1, size).astype(np.uint64)
        sums = np.zeros((len(words), size + 1), np.uint64)
        for k in range(size):
            sums[:, k + 1] = sums[:, k] * np.uint64(BASE) + letters[:, k] + np.uint64(1)
        found, power = [], 1
        for length in range(1, min(size, self.longest) + 1):
            power = power * BASE & 0xFFFFFFFFFFFFFFFF
            wanted = sums[:, length:] - sums[:, :-length] * np.uint64(power)
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            found.append(np.where(self.hashes[at] == wanted, self.order[at], -1))
        return found

    def batches(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Words grouped by length: their row numbers and arcs."""
        rows = defaultdict(list)
        for k, word in enumerate(words):
            rows[len(word)].append(k)
        for size, own in rows.items():
            step = max(1, 400_000 // size)
            for at in range(0, len(own), step):
                part = own[at:at + step]
                yield np.array(part), self.arcs([words[k] for k in part])

    def forward(self, arcs: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log probability of every prefix, and the arcs' log scores."""
        padded = np.append(self.scores, -np.inf)
        weights = [padded[x] for x in arcs]
        count, size = arcs[0].shape
        alpha = np.full((size + 1, count), -np.inf)
        alpha[0] = 0
        for stop in range(1, size + 1):
            ways = np.stack([alpha[stop - k - 1] + w[:, stop - k - 1]
                             for k, w in enumerate(weights[:stop])])
            top = np.maximum(ways.max(axis=0), -1e300)
            alpha[stop] = top + np.log(np.maximum(np.exp(ways - top).sum(axis=0), 1e-300))
        return alpha, weights

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability, summed over its segmentations."""
        found = np.zeros(len(words))
        for rows, arcs in self.batches(words):
            found[rows] = self.forward(arcs)[0][-1]
        return found

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the segmentations of the words, each word once."""
        total = np.zeros(len(self.scores))
        for _, arcs in self.batches(words):
            alpha, weights = self.forward(arcs)
            size, count = alpha.shape[0] - 1, alpha.shape[1]
            beta = np.full((size + 1, count), -np.inf)
            beta[size] = 0
            for start in range(size - 1, -1, -1):
                ways = np.stack([beta[start + k + 1] + w[:, start]
                                 for k, w in enumerate(weights[:size - start])])
                top = np.maximum(ways.max(axis=0), -1e300)
                beta[start] = top + np.log(np.maximum(np.exp(ways - top).sum(axis=0), 1e-300))
            for k, (pieces, w) in enumerate(zip(arcs, weights, strict=True)):
                share = np.exp(alpha[:size - k].T + w + beta[k + 1:].T - alpha[-1][:, None])
                used = pieces >= 0
                total += np.bincount(pieces[used], share[used], len(total))
        return total


def subword_pieces(ranks: dict[bytes, int]) -> tuple[list[bytes], np.ndarray]:
    """Pieces that lower-cased words can hold, and first scores by Zipf's law of their ranks.

    A word is spelled with a space before it, as the tokenizer's pieces are.
    """
    fit = [(rank, x) for x, rank in ranks.items()
           if x == x.lower() and len(x.split()) <= 1 and not x[1:].count(b" ")]
    fit.sort()
    weights = 1 / (np.array([rank for rank, _ in fit]) + 10.0)
    return [x for _, x in fit], np.log(weights / weights.sum())


def token_blocks(docs: DataFrame, id_col: str, text_col: str, train: str) -> DataFrame:
    """Texts as blocks of token numbers with the distinct words and their training counts."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: defaultdict = defaultdict()

        def block() -> pa.RecordBatch:
            tokens = np.concatenate(rows)
            learned = np.repeat(np.array(trained), [len(x) for x in rows])
            # Byte planes compress better than numbers: the upper ones are mostly zero.
            planes = tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T
            values = {"block": [uuid.uuid4().hex], "ids": [pa.concat_arrays(ids)],
                      "lengths": [np.array([len(x) for x in rows], np.int32)],
                      "tokens": [planes.tobytes()], "words": [list(index)],
                      "train": [np.bincount(tokens[learned], minlength=len(index)).astype(np.int32)]}
            return pa.RecordBatch.from_pydict(values, schema)

        schema, size = None, 0
        rows, ids, trained = [], [], []
        for batch in batches:
            schema = schema or pa.schema([("block", pa.string()), ("ids", pa.list_(batch.column(0).type)),
                                          ("lengths", pa.list_(pa.int32())), ("tokens", pa.binary()),
                                          ("words", pa.list_(pa.binary())), ("train", pa.list_(pa.int32()))])
            for k, (text, learn) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                if not rows:
                    index = defaultdict()
                    index.default_factory = index.__len__
                text = (text.as_py() or "").encode().lower()
                numbers = list(map(index.__getitem__, [*text.split(), END]))
                rows.append(np.array(numbers, np.int64))
                ids.append(batch.column(0).slice(k, 1))
                trained.append(learn.as_py())
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield block()
                    rows, ids, trained, size = [], [], [], 0
        if rows:
            yield block()

    return docs.select(F.col(id_col), F.col(text_col).cast("string"), F.col(train)) \
        .mapInArrow(run, BLOCK_SCHEMA.format(kind))


def fit_pieces(words: DataFrame, pieces: list[bytes], scores: np.ndarray) -> np.ndarray:
    """Piece scores after expectation maximisation over distinct words."""
    context = words.sparkSession.sparkContext
    for _ in range(PASSES):
        shared = context.broadcast((pieces, scores))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, total = PieceLattice(*shared.value), np.zeros(len(shared.value[0]))
            for batch in batches:
                own = [b" " + x for x in batch.column(0).to_pylist()]
                total += lattice.expected_counts(own)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        counted = words.select("word").mapInArrow(expect, "piece long, n double") \
            .groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        total = np.full(len(pieces), 0.01)
        total[counted.piece] += counted.n
        scores = np.log(total / total.sum())
    return scores


def score_texts(docs: DataFrame, ranks: dict[bytes, int], train: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Texts whose boolean column `train` is true are learned from. Words are runs between
    ASCII white space with A-Z lower-cased, and each text ends in one more token; a null or
    empty text has that token alone. Scores are log10 probabilities: `base_score` of a
    smoothed word unigram, `score` of the lattice model. Without training texts every word
    is spelled by the vocabulary's first scores. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    blocks = stage(token_blocks(docs, id_col, text_col, train), "token-blocks")
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "train")).alias("place", "x")) \
        .select("block", "place", F.col("x.words").alias("word"), F.col("x.train").alias("train"))
    counts = stage(words.groupBy("word").agg(F.sum("train").alias("n")), "word-counts")
    known = counts.filter("n > 0")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    pieces, scores = subword_pieces(ranks)
    if distinct:
        scores = fit_pieces(known.filter(F.col("word") != F.lit(END)), pieces, scores)
    shared = spark.sparkContext.broadcast((pieces, scores))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(*shared.value)
        for batch in batches:
            own = batch.column(0).to_pylist()
            n = batch.column(1).to_numpy(zero_copy_only=False)
            spelled = lattice.log_probabilities([x if x == END else b" " + x for x in own])
            if total:
                kept = np.maximum(n - DISCOUNT, 0)
                with np.errstate(divide="ignore"):
                    spelled = np.logaddexp(np.log(kept), np.log(DISCOUNT * distinct) + spelled) - np.log(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spelled / np.log(10))], names=["word", "n", "score"])

    weighed = counts.mapInArrow(weigh, "word binary, n long, score double")
    listed = words.select("block", "place", "word").join(weighed, "word") \
        .groupBy("block").agg(F.collect_list(F.struct("place", "n", F.col("score").cast("float"))).alias("known"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, lengths, tokens, words in zip(*batch.columns, strict=True):
                place, n, value = (words.values.field(k).to_numpy() for k in range(3))
                order = np.argsort(place)
                n, value = n[order], value[order].astype(np.float64)
                base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
                planes = np.frombuffer(tokens.as_py(), np.uint8).reshape(4, -1)
                tokens = np.ascontiguousarray(planes.T).view("<u4").ravel()
                lengths = lengths.values.to_numpy().astype(np.int64)
                starts = np.cumsum(lengths) - lengths
                sums = [np.add.reduceat(x[tokens], starts) for x in ((n > 0).astype(np.int64), base, value)]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(lengths), *map(pa.array, sums)],
                    names=["id", "n_tokens", "n_known", "base_score", "score"])

    scored = blocks.select("block", "ids", "lengths", "tokens").join(listed, "block") \
        .select("ids", "lengths", "tokens", "known") \
        .mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
