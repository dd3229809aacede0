"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of letter sequences up to ORDER characters. All models lie in
shared sorted hash arrays with one column of log probabilities per language, so a
text's characters are looked up once for all languages. The language with the lowest
cross-entropy per character wins. A text is rejected when even that is higher than the
spread of the language's own texts explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: Training texts per language, about; a larger table is sampled by a hash of the id.
TRAIN_TEXTS = 3000
DISCOUNT = 0.75
#: A text is rejected above its language's mean cross-entropy by this many standard
#: deviations and this share of the way to random letters.
REJECT_AT, REJECT_SHARE = 6.0, 0.25
#: Characters scored together, and values held for them.
STEP = 1 << 20
SPACE = 32
UNKNOWN = "und"
MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(x).isalpha() for x in range(0x110000)])


def letters_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts behind one another, and how many each text has.

    Every run of other characters is one space, and texts start and end with a space. A
    text without letters is a single space.
    """
    padded = [f" {(text or '').lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([len(x) for x in padded], np.int64)
    starts = np.cumsum(sizes) - sizes
    is_letter = letters()[codes]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    keep[starts] = True
    return np.where(is_letter, codes, np.uint32(SPACE))[keep], np.add.reduceat(keep, starts, dtype=np.int64)


def groups_of(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about STEP characters; a longer text is a list of its own."""
    group, size = [], 0
    for text in texts.to_pylist():
        group.append(text)
        size += len(text or "")
        if size >= STEP:
            yield group
            group, size = [], 0
    if group:
        yield group


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` characters."""
    found = np.full(max(0, len(codes) - size + 1), size, np.uint64)
    for k in range(size):
        found = (found ^ found >> np.uint64(32)) * MIX + codes[k:len(found) + k]
    return found


class HashArray:
    """Rows of values under sorted hashes; a directory of leading bits tells where to look."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        hashes = self.spread(hashes)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]
        bits = (len(hashes) * 4).bit_length()
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    @staticmethod
    def spread(hashes: np.ndarray) -> np.ndarray:
        return (hashes ^ hashes >> np.uint64(32)) * MIX

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each hash, and whether it is there."""
        wanted, last = self.spread(hashes), len(self.hashes) - 1
        at = np.minimum(self.starts[(wanted >> self.shift).astype(np.int64)], last)
        before = np.flatnonzero(self.hashes[at] < wanted)
        while len(before := before[at[before] < last]):
            at[before] += 1
            before = before[self.hashes[at[before]] < wanted[before]]
        return at, self.hashes[at] == wanted


@dataclass
class LanguageModels:
    """For each order: log probabilities of runs, and backoff weights of contexts, by language."""

    languages: list[str]
    grams: list[HashArray]
    contexts: list[HashArray]
    unseen: float
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None

    def log_probabilities(self, codes: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
        """Log probability of the characters at some places, for each language."""
        found = np.full((len(at), len(self.languages)), self.unseen)
        if not order:
            return found
        hashes = np.full(len(at), order, np.uint64)
        for k in range(order):
            hashes = (hashes ^ hashes >> np.uint64(32)) * MIX + codes[at - order + 1 + k]
        rows, hit = self.grams[order - 1].find(hashes)
        found[hit] = self.grams[order - 1].values[rows[hit]]
        miss = np.flatnonzero(~hit)
        if len(miss):
            found[miss] = self.log_probabilities(codes, at[miss], order - 1)
            if order > 1:
                before = np.full(len(miss), order - 1, np.uint64)
                for k in range(order - 1):
                    before = (before ^ before >> np.uint64(32)) * MIX + codes[at[miss] - order + 1 + k]
                rows, hit = self.contexts[order - 1].find(before)
                found[miss[hit]] += self.contexts[order - 1].values[rows[hit]]
        return found

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability per character of each text and language, and the characters."""
        codes, sizes = letters_of(texts)
        owner = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(codes)) - (np.cumsum(sizes) - sizes)[owner]
        padded = np.concatenate([np.zeros(ORDER - 1, np.uint32), codes])
        total, step = np.zeros((len(texts), len(self.languages))), max(1, STEP // len(self.languages))
        for start in range(0, len(codes), step):
            part = slice(start, start + step)
            rows, hit = self.grams[-1].find(gram_hashes(padded[start:start + step + ORDER - 1], ORDER))
            # The first characters of a text have shorter contexts; its opening space is given.
            hit &= place[part] >= ORDER - 1
            values = np.where(hit[:, None], self.grams[-1].values[rows], 0)
            orders = np.where(hit, 0, np.minimum(place[part] + 1, ORDER))
            for order in range(2, ORDER + 1):
                at = np.flatnonzero(orders == order)
                values[at] = self.log_probabilities(codes, at + start, order)
            first = np.flatnonzero(np.diff(owner[part], prepend=-1))
            total[owner[part][first]] -= np.add.reduceat(values, first, axis=0)
        return total / np.maximum(sizes - 1, 1)[:, None], sizes - 1


def fit_models(counts: pd.DataFrame) -> LanguageModels:
    """Interpolated Kneser-Ney models from counts (lang, gram, n) of ORDER-character runs.

    Lower orders count in how many different contexts a run occurs.
    """
    languages = sorted(counts.lang.unique())
    alphabet = len({x for gram in counts.gram.unique() for x in gram}) + 1
    levels = [counts]
    for _ in range(ORDER - 1):
        level = levels[0]
        shorter = pd.DataFrame({"lang": level.lang, "gram": level.gram.str[1:], "n": 1})
        levels.insert(0, shorter.groupby(["lang", "gram"], as_index=False).n.sum())
    grams, contexts, lower = [], [], None
    for order, level in enumerate(levels, 1):
        wide = level.pivot(index="gram", columns="lang", values="n").reindex(columns=languages).fillna(0)
        before = wide.index.str[:-1]
        totals = wide.groupby(before).sum()
        kinds = (wide > 0).groupby(before).sum()
        backoff = (DISCOUNT * kinds / totals.where(totals > 0)).fillna(1.0)
        rest = 1 / alphabet if lower is None else lower.reindex(wide.index.str[1:]).to_numpy()
        total = totals.loc[before].to_numpy()
        seen = np.divide(np.maximum(wide.to_numpy() - DISCOUNT, 0), total, out=np.zeros(wide.shape), where=total > 0)
        lower = pd.DataFrame(seen + backoff.loc[before].to_numpy() * rest, wide.index, languages)
        for table, values in ((grams, lower), (contexts, backoff)):
            size = order if table is grams else order - 1
            hashes = np.array([gram_hashes(np.frombuffer(x.encode("utf-32-le"), np.uint32), size)[0]
                               if size else 0 for x in values.index], np.uint64)
            table.append(HashArray(hashes, np.log(values.to_numpy())))
    return LanguageModels(languages, grams, contexts, -np.log(alphabet))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModels | None:
    """Fit the models and calibrate their rejection on labelled texts; None without any.

    Rows with a null text or language are passed over.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).dropna(subset=["text", "lang"])
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items()
                                        for x in (lang, min(1.0, TRAIN_TEXTS / n)))), F.col("lang"))
    draw = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.filter(draw < share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang").text:
                codes, sizes = letters_of(texts.tolist())
                codes = [x for x in np.split(codes, np.cumsum(sizes)[:-1]) if len(x) >= ORDER]
                if codes:
                    runs = np.concatenate([np.lib.stride_tricks.sliding_window_view(x, ORDER) for x in codes])
                    keys, n = np.unique(np.ascontiguousarray(runs).view(f"V{4 * ORDER}"), return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang] * len(keys), "gram": [x.tobytes().decode("utf-32-le") for x in keys],
                        "n": n.astype(np.int64)})

    counts = sample.mapInArrow(count, "lang string, gram string, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if not len(counts):
        return None
    models = fit_models(counts)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for texts in groups_of(batch.column(1)):
                own, langs = langs[:len(texts)], langs[len(texts):]
                values, n = models.cross_entropies(texts)
                rows = [k for k, lang in enumerate(own) if n[k] and lang in models.languages]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own[k] for k in rows], pa.string()),
                     pa.array([values[k, models.languages.index(own[k])] for k in rows], pa.float64()),
                     pa.array(n[rows], pa.int64())], names=["lang", "bits", "n"])

    # Short texts vary more: the spread is that of one character, and a text's is its share.
    bits, n = F.col("bits"), F.col("n")
    measured = {row.lang: row for row in sample.mapInArrow(measure, "lang string, bits double, n long").groupBy("lang")
                .agg(F.count(n).alias("texts"), F.sum(n).alias("n"), F.sum(bits * n).alias("once"),
                     F.sum(bits * bits * n).alias("squared")).collect()}
    middle = {lang: row.once / row.n for lang, row in measured.items()}
    models.mean = np.array([middle.get(x, models.unseen) for x in models.languages])
    models.spread = np.array([
        max(0.0, (measured[x].squared - middle[x] * measured[x].once) / measured[x].texts) ** 0.5
        if x in middle else 1.0 for x in models.languages])
    return models


def identify(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred, score, accepted.

    `lang_pred` is the likeliest language, or "und" for a text that is null or has no
    letter, and for all texts without models. `score` is the language's share of the
    likelihood of ten average characters. `accepted` is false for "und" and for texts too
    unlike the training texts of their language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kind = docs.schema[id_col].dataType.simpleString()

    def judge(texts: list[str | None], models: LanguageModels | None) -> Iterator[tuple[str, float, bool]]:
        if not models:
            yield from [(UNKNOWN, 0.0, False)] * len(texts)
            return
        limits = models.mean + REJECT_SHARE * (-models.unseen - models.mean)
        for values, n in zip(*models.cross_entropies(texts), strict=True):
            best = int(values.argmin())
            if n:
                yield (models.languages[best], float(1 / np.exp(10 * (values[best] - values)).sum()),
                       bool(values[best] <= limits[best] + REJECT_AT * models.spread[best] / np.sqrt(n)))
            else:
                yield UNKNOWN, 0.0, False

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for texts in groups_of(batch.column(1)) for row in judge(texts, shared.value)]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in
                                    zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True))],
                names=["id", "lang_pred", "score", "accepted"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")) \
        .mapInArrow(predict, f"id {kind}, lang_pred string, score double, accepted boolean") \
        .withColumnRenamed("id", id_col)
