"""Secret scans: fixed patterns, and character Markov models for what they miss.

Long runs of key-like characters are scored by two first-order Markov models, one of
random strings and one of ordinary identifiers. A run whose log-likelihood ratio favours
the random model is reported. Everything is DataFrame expressions: match positions come
from the lengths of the text between matches, and the ratio of a character pair from an
array indexed by both characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.shared import stage

#: Kinds in report order with their patterns; an assigned value counts from 6 characters.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED = 6
RANDOM = "random"
#: Runs that the Markov models judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Log-likelihood ratio from which a run is reported (natural log), if not more than this share of
#: ordinary samples held out from training reach it; else the ratio that only so many reach.
MIN_RATIO, MAX_FALSE = 8.0, 0.001
#: Random samples that the models need; with fewer they judge nothing.
MIN_SAMPLES = 10
#: Documents that give labelled samples, about.
TRAIN_TEXTS = 20_000
#: Printable ASCII starts here and has so many characters.
FIRST, LETTERS = 32, 96


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Array of (kind, no, gap, value, size): each match and the text between it and the last."""
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if kind == "assign" else 0))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) if kind == "assign" else value
    gaps = F.split(text, pattern, -1)
    rows = F.transform(whole, lambda x, k: F.struct(
        F.lit(kind).alias("kind"), k.alias("no"), F.char_length(F.get(gaps, k)).alias("gap"),
        F.get(value, k).alias("value"), F.char_length(x).alias("size")))
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast(
        "array<struct<kind:string,no:int,gap:int,value:string,size:int>>"))


def spans(docs: DataFrame, patterns: dict[str, str], id_col: str, text_col: str) -> DataFrame:
    """(id, kind, start, stop, value): leftmost matches that do not overlap, in code points."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), text.alias("text")) \
        .select("id", F.explode(F.concat(*(matches(F.col("text"), *x) for x in patterns.items()))).alias("x")) \
        .select("id", "x.*")
    sofar = Window.partitionBy("id", "kind").orderBy("no")
    stop = F.sum(F.col("gap") + F.col("size")).over(sofar)
    return found.withColumn("stop", stop).select(
        "id", "kind", (F.col("stop") - F.col("size")).alias("start"), "stop", "value")


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(value, random): samples that texts label by themselves.

    Access keys, hexadecimal runs and assigned values with digits inside are random strings.
    Ordinary are words of 8 letters and more, also joined as identifiers, URLs and paths, and
    what paths and dates look like: neighbouring words and numbers joined by slashes or hyphens.
    """
    share = min(1.0, TRAIN_TEXTS / max(1, docs.count()))
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)) < share * 1_000_000
    texts = docs.filter(draw).select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def values(pattern: str, random: bool) -> DataFrame:
        return texts.select(F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("value"),
                            F.lit(random).alias("random"))

    secret = values(PATTERNS["access"], True).unionByName(values(PATTERNS["hex"], True)) \
        .unionByName(values(r"(?<=[=:]\x20?)(?!//)(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}", True))
    word = r"[A-Za-z]+|[0-9]+"
    neighbours = F.regexp_extract_all(F.regexp_replace("text", PATTERNS["hex"], " "), F.lit(rf"\b(?:{word})\b"), F.lit(0))
    digits = F.filter("words", lambda x: x.rlike("^[0-9]+$"))
    joined = texts.select(neighbours.alias("words")).select(F.explode(F.array(*[
        F.array_join(F.slice(parts, 1, 8), sign) for parts in (F.col("words"), digits) for sign in "/-_"])).alias("value"),
        F.lit(False).alias("random"))
    return secret.unionByName(values(r"\b[A-Za-z]{8,}(?:[_-][A-Za-z0-9]+)*\b", False)) \
        .unionByName(values(r"(?<=://)[A-Za-z0-9+/_=.-]+", False)).unionByName(joined)


def pair_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of every pair of printable characters.

    Unseen pairs are smoothed by one count in each model. A pair of punctuation marks that
    neither has seen tells nothing, so that ruled lines are no secrets. Null values are passed over.
    """
    pairs = samples.filter("length(value) > 1").select("random", "value").select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda k: F.substr("value", k, F.lit(2)))).alias("pair"))
    counts = {(row.random, row.pair): row["count"] for row in
              pairs.filter(F.col("pair").rlike(r"^[\x20-\x7E]{2}$")).groupBy("random", "pair").count().collect()}
    before: dict[tuple[bool, str], int] = {}
    for (random, pair), n in counts.items():
        before[random, pair[0]] = before.get((random, pair[0]), 0) + n

    def log_chance(random: bool, a: str, b: str) -> float:
        return math.log((counts.get((random, a + b), 0) + 1) / (before.get((random, a), 0) + LETTERS))

    def ratio(a: str, b: str) -> float:
        seen = a.isalnum() or b.isalnum() or (True, a + b) in counts or (False, a + b) in counts
        return log_chance(True, a, b) - log_chance(False, a, b) if seen else 0.0

    signs = [chr(FIRST + k) for k in range(LETTERS)]
    return [ratio(a, b) for a in signs for b in signs]


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the pair ratios of a string of printable ASCII characters."""
    weights = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    place = lambda k: F.ascii(F.substr(value, k, F.lit(1))) - FIRST
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                       lambda total, k: total + F.get(weights, place(k) * LETTERS + place(k + 1)))


def random_runs(samples: DataFrame) -> tuple[Column, float]:
    """The ratio of a run `value`, and from which ratio on it counts as random.

    A fifth of the ordinary samples that are long enough to be judged are held out to set the limit.
    """
    held_out = ~F.col("random") & F.col("value").rlike(f"^{CANDIDATE}$") & (F.pmod(F.xxhash64("value"), F.lit(5)) == 0)
    ratio = likelihood_ratio(F.col("value"), pair_ratios(samples.filter(~held_out)))
    if samples.filter("random").limit(MIN_SAMPLES).count() < MIN_SAMPLES:
        return ratio, math.inf
    worst = samples.filter(held_out).agg(F.percentile_approx(ratio, F.lit(1 - MAX_FALSE))).first()[0]
    return ratio, max(MIN_RATIO, worst or 0.0)


def find_secrets(docs: DataFrame, samples: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, kind, start, stop): secrets of every whole text, start and stop in code points.

    `samples` are labelled strings (value, random) for the Markov models. Their finds have
    the kind "random" and never overlap one of the patterns' finds. Null and empty texts
    have none. Other columns of `docs` are ignored.
    """
    ratio, limit = random_runs(samples)
    fixed = F.col("kind") != RANDOM
    found = spans(docs, PATTERNS | {RANDOM: CANDIDATE}, id_col, text_col).filter(
        F.when(F.col("kind") == "assign", F.length("value") >= MIN_ASSIGNED)
        .when(fixed, True).otherwise(ratio >= limit))
    before = Window.partitionBy("id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("id").orderBy("start", "stop").rowsBetween(1, Window.unboundedFollowing)
    apart = (F.coalesce(F.max(F.when(fixed, F.col("stop"))).over(before), F.lit(0)) <= F.col("start")) & \
        F.coalesce(F.min(F.when(fixed, F.col("start"))).over(after) >= F.col("stop"), F.lit(True))
    return found.withColumn("apart", apart).filter(fixed | F.col("apart")) \
        .select(F.col("id").alias(id_col), "kind", "start", "stop")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_assign, n_access, n_hex, base_sha256, spans.

    The models learn from the texts' own labelled samples. Spans read kind:start:end.
    """
    kinds = [*PATTERNS, RANDOM]
    found = find_secrets(docs, stage(labelled_samples(docs, id_col, text_col), "secret-samples"), id_col, text_col)
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    listed = found.groupBy(id_col).agg(
        *(F.count_if(F.col("kind") == x).alias(f"n_{x}") for x in PATTERNS),
        F.sort_array(F.collect_list(F.struct("start", order.alias("rank"), "kind", "stop"))).alias("found"))
    text = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)), ",")
    rows = F.coalesce("found", F.array().cast("array<struct<start:bigint,rank:bigint,kind:string,stop:bigint>>"))
    return docs.select(id_col).join(listed, id_col, "left").select(
        id_col, *(F.coalesce(f"n_{x}", F.lit(0)).cast("long").alias(f"n_{x}") for x in PATTERNS),
        F.sha2(text(F.filter(rows, lambda x: x.kind != RANDOM)), 256).alias("base_sha256"),
        text(rows).alias("spans"))
