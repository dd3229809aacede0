"""One job per corpus operator: apply it to its whole table and return the result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe, centroid_clusters, decontamination, exact_dedup, language_id, lattice_lm, line_dedup, near_dup, secret_scan,
    site_style, warc)
from ledgerlens.llm.shared import fold, table


def duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    groups = exact_dedup.duplicate_groups(table(spark, base, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Digest of every document after lines that many documents share are dropped."""
    docs = table(spark, base, "documents")
    cleaned = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.load_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return byte_bpe.digest_round_trip(table(spark, base, "documents"), ranks)


def web_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write every page into WARC archives and list the records read back."""
    records = warc.archive_round_trip(table(spark, base, "pages")).filter("gap is null")
    page = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dup.near_duplicate_groups(table(spark, base, "documents"), words=3, similarity=0.85)


def text_likelihood(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.load_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    docs = table(spark, base, "documents").select("doc_id", "text", (fold("doc_id") != 1).alias("train"))
    return lattice_lm.score_texts(docs, ranks, "train").select(
        "doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, base, "documents")
    models = language_id.train(docs.filter(fold("doc_id") != 0))
    return language_id.identify(docs, models).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other values."""
    return decontamination.contaminated_documents(table(spark, base, "documents"), table(spark, base, "benchmark"))


def leaked_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials and keys in every document, by pattern and by character models."""
    return secret_scan.secret_report(table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, base, "pages")
    urls = pages.select("page_id", "url")
    return site_style.main_texts(pages).join(urls, "page_id", "left").select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every usable embedding, with the squared distances of its cluster and of all."""
    found, centroids = centroid_clusters.cluster_vectors(table(spark, base, "embeddings"))
    sums = {x.cluster: x.total for x in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(k, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
            for k, total in sums.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
