"""Loading the book and its models from a folder of input tables."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import models as m
from ledgerlens.sources import tables
from ledgerlens.sources.landing import current_book
from ledgerlens.sources.publish import table_name


def dataset_tag(base: str) -> str:
    """A short, stable tag of an input folder, used to name its published tables."""
    clean = os.path.normpath(base)
    digest = hashlib.sha1(clean.encode()).hexdigest()[:8]
    return table_name(os.path.basename(clean), digest)


@dataclass
class Book:
    """Lazy models of one input folder; the metrics table is persisted once."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict)

    def _get(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    @property
    def records(self) -> DataFrame:
        return self._get("records", lambda: tables.account_records(self.spark, self.base))

    @property
    def extracts(self) -> DataFrame:
        return self._get("extracts", lambda: tables.extract_files(self.spark, self.base))

    @property
    def requests(self) -> DataFrame:
        return self._get("requests", lambda: tables.filter_requests(self.spark, self.base))

    @property
    def rules(self) -> DataFrame:
        return self._get("rules", lambda: tables.quality_rules(self.spark, self.base))

    @property
    def book(self) -> DataFrame:
        return self._get("book", lambda: current_book(self.records, self.extracts))

    @property
    def staged(self) -> DataFrame:
        return self._get("staged", self._materialized_staged)

    def _materialized_staged(self) -> DataFrame:
        # The staged book feeds both dimensions and the fact: merge it once.
        staged = m.stage_accounts(self.book).persist(StorageLevel.MEMORY_AND_DISK)
        staged.count()
        return staged

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: m.dim_customer(self.staged))

    @property
    def accounts(self) -> DataFrame:
        return self._get("accounts", lambda: m.dim_account(self.staged))

    @property
    def fact(self) -> DataFrame:
        return self._get("fact", lambda: m.account_snapshot(self.staged))

    @property
    def spine(self) -> DataFrame:
        return self._get("spine", lambda: m.account_spine(*[self._spine_rows()] * 3))

    def _spine_rows(self) -> DataFrame:
        # The spine takes a few narrow columns. Unless the whole staged book is there
        # already, only those are merged and kept, not the long texts and series.
        if "staged" in self._cache:
            return self.staged
        rows = m.stage_accounts(self.book).select(*m.SPINE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()
        return rows

    @property
    def metrics(self) -> DataFrame:
        return self._get("metrics", self._materialized_metrics)

    def _materialized_metrics(self) -> DataFrame:
        # Persisted and filled once: every dashboard job reads it, and plans
        # over the cached copy carry its real size.
        metrics = m.account_metrics(self.spine).persist(StorageLevel.MEMORY_AND_DISK)
        metrics.count()
        return metrics

    def tag(self) -> str:
        return dataset_tag(self.base)
