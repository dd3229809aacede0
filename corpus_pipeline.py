"""Corpus pipeline: from raw documents to a clean, deduplicated and tokenized table.

Each stage takes (spark, docs, folder of input tables) and returns the documents it keeps
with their columns; the last returns their token ids. `run` writes each stage's result to
the shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, decontamination, exact_dedup, language_id, near_dup
from ledgerlens.llm.shared import stage, table

#: Up to this many dropped ids (8 bytes each) are broadcast, so that texts need no shuffle.
BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in `dropped`."""
    dropped = stage(dropped.select("doc_id").distinct(), "dropped-ids")
    if dropped.count() <= BROADCAST_IDS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the labels."""
    found = language_id.identify(docs, language_id.train(docs))
    return without(docs, found.filter("not accepted"))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without(docs, exact_dedup.duplicate_groups(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without(docs, near_dup.near_duplicate_groups(docs).filter("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or with other values."""
    return without(docs, decontamination.contaminated_documents(docs, table(spark, base, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """(doc_id, ids): token ids of every remaining document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode(docs, byte_bpe.load_ranks(path))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, base, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, base), name.replace(" ", "-"))
    return docs
