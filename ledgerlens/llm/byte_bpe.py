"""Byte-level BPE encoding and decoding with padded numpy matrices.

A text is split by the vocabulary's pattern. The distinct pieces of a batch are laid
out by length as rows of padded matrices, and all rows of a matrix merge together:
in each round every row merges its leftmost pair of minimum rank, looked up in a hash
table of pairs, and rows without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies; white space by its Unicode property.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Longest piece, in bytes, that goes through a matrix; longer ones merge through a heap,
#: because a round over a whole row costs as much as the row is long.
MATRIX_BYTES = 256
#: Pieces whose ids a task keeps for later batches.
KEPT_PIECES = 400_000
NONE = np.int64(1) << 40


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merger."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:k]] << 32 | ranks[token[k:]], rank)
                 for token, rank in ranks.items() for k in range(1, len(token))
                 if token[:k] in ranks and token[k:] in ranks]
        self.shift = np.uint64(64 - max(4, (len(pairs) * 4).bit_length()))
        size = 1 << 64 - int(self.shift)
        self.keys, self.merged = np.full(size, -1, np.int64), np.full(size, NONE, np.int64)
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        slot = self.slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.merged[slot[put]] = keys[put], merged[put]
            left = np.ones(len(keys), bool)
            left[put] = False
            keys, merged, slot = keys[left], merged[left], (slot[left] + 1) % size

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, NONE where there is none or a side is padding (-1)."""
        keys = np.where((left < 0) | (right < 0), -2, left << 32 | right)
        slot, found = self.slots(keys), np.full(keys.shape, NONE)
        open_ = np.flatnonzero(keys.ravel() != -2)
        keys, slot, flat = keys.ravel(), slot.ravel(), found.ravel()
        while len(open_):
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            flat[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
            slot[open_] = (slot[open_] + 1) % len(self.keys)
        return flat.reshape(found.shape)


class ByteBpe:
    """Encoder and decoder of one vocabulary of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pairs = ranks, PairTable(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.split = regex.compile(PATTERN).findall

    def merge_matrix(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of pieces of similar length."""
        lengths = np.array([len(x) for x in pieces])
        width = int(lengths.max())
        flat = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in pieces), np.uint8)
        ids = np.where(np.arange(width) < lengths[:, None], self.bytes[flat].reshape(-1, width), -1)
        merged, rows = self.pairs(ids[:, :-1], ids[:, 1:]), np.arange(len(pieces))
        done: list[list[int]] = [[]] * len(pieces)
        while len(rows):
            at = merged.argmin(axis=1) if merged.shape[1] else np.zeros(len(rows), np.int64)
            best = merged[np.arange(len(rows)), at] if merged.shape[1] else np.full(len(rows), NONE)
            over = best == NONE
            if over.any():
                for row, tokens in zip(rows[over], ids[over].tolist(), strict=True):
                    done[row] = [x for x in tokens if x >= 0]
                rows, ids, merged, at, best = (x[~over] for x in (rows, ids, merged, at, best))
                if not len(rows):
                    break
            # Close the gap that the right token of each merged pair leaves.
            every, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids[every, at] = best
            ids = np.where(columns <= at[:, None], ids[:, :-1], ids[:, 1:])
            merged = np.where(columns[:-1] <= at[:, None], merged[:, :-1], merged[:, 1:])
            if merged.shape[1]:
                before, after = np.maximum(at - 1, 0), np.minimum(at, merged.shape[1] - 1)
                for k in (before, after):
                    merged[every, k] = self.pairs(ids[every, k], ids[every, k + 1])
        return done

    def merge_long(self, piece: bytes) -> list[int]:
        """Token ids of one long piece, by a heap of pairs over a linked list."""
        ranks, size = self.ranks, len(piece)
        stop, start = list(range(1, size + 1)), list(range(-1, size - 1))

        def offer(k: int) -> None:
            if k >= 0 and stop[k] < size and (rank := ranks.get(piece[k:stop[stop[k]]])) is not None:
                heapq.heappush(heap, (rank, k, stop[stop[k]]))

        heap: list[tuple[int, int, int]] = []
        for k in range(size - 1):
            offer(k)
        while heap:
            _, k, end = heapq.heappop(heap)
            if stop[k] and stop[k] < size and stop[stop[k]] == end:
                right, stop[k] = stop[k], end
                stop[right] = 0
                if end < size:
                    start[end] = k
                offer(k)
                offer(start[k])
        found, k = [], 0
        while k < size:
            found.append(ranks[piece[k:stop[k]]])
            k = stop[k]
        return found

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece; a piece that is a token is that token."""
        found = [[self.ranks[x]] if x in self.ranks else None for x in pieces]
        buckets: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if found[k] is None:
                if len(piece) > MATRIX_BYTES:
                    found[k] = self.merge_long(piece)
                else:
                    buckets.setdefault((len(piece) + 3) // 4 if len(piece) <= 32 else
                                       8 + len(piece).bit_length(), []).append(k)
        for rows in buckets.values():
            for at in range(0, len(rows), 20_000):
                part = rows[at:at + 20_000]
                for k, ids in zip(part, self.merge_matrix([pieces[k] for k in part]), strict=True):
                    found[k] = ids
        return found

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a token sequence."""
        return b"".join(map(self.tokens.__getitem__, ids))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(id, ids): token ids of each whole text, without special tokens.

    A null or empty text has no tokens. Other columns of `docs` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, known = ByteBpe(shared.value), {}
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                split = [bpe.split(text.as_py() or "") for text in part.column(1)]
                new = list({x for pieces in split for x in pieces if x not in known})
                if len(known) > KEPT_PIECES:
                    known, new = {}, list({x for pieces in split for x in pieces})
                ids = bpe.encode_pieces([x.encode() for x in new])
                known.update(zip(new, (np.array(x, np.int32) for x in ids), strict=True))
                rows = [np.concatenate([known[x] for x in pieces]) if pieces else np.zeros(0, np.int32)
                        for pieces in split]
                offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))],
                    names=["id", "ids"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")) \
        .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """(id, data): the bytes of each token sequence; a null sequence gives no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kind = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(shared.value.values(), default=-1) + 1
        tokens = np.full(size, b"", object)
        for token, rank in shared.value.items():
            tokens[rank] = token
        for batch in batches:
            data = [b"".join(tokens[x.values.to_numpy()]) if x.is_valid else b"" for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())],
                                             names=["id", "data"])

    return encoded.select(F.col(id_col).alias("id"), ids_col) \
        .mapInArrow(run, f"id {kind}, data binary").withColumnRenamed("id", id_col)


def digest_round_trip(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of each whole text, encoded and decoded again.

    Ids are hashed as decimal numbers joined by one space.
    """
    encoded = encode(docs, ranks, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(shared.value.values(), default=-1) + 1
        tokens, names = np.full((2, size), b"", object)
        for token, rank in shared.value.items():
            tokens[rank], names[rank] = token, b"%d" % rank
        for batch in batches:
            rows = [x.values.to_numpy() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, rows), pa.int64()),
                 pa.array([hashlib.sha256(b" ".join(names[x])).hexdigest() for x in rows]),
                 pa.array([hashlib.sha256(b"".join(tokens[x])).hexdigest() for x in rows])],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select(F.col(id_col).alias("id"), "ids") \
        .mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string") \
        .withColumnRenamed("id", id_col)
