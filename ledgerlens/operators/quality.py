"""Declarative data-quality checks and the rule-suite report.

Each check returns the violating rows (or values); an empty result passes. The
suite evaluates a table of rules: row-level rules of one model share a single
aggregation pass (failing rows per rule; distinct failing values for accepted
values), grouped and referential rules run as one aggregate or anti join each,
and the per-rule counts are unioned into one report.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.exprs import fold_ascii


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by two or more rows, with ``n_rows``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside the list (exact), with ``n_rows``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))


def range_violation(column: str, min_value=None, max_value=None) -> Column:
    """True where a non-NULL value lies outside inclusive bounds (NULL bound: open)."""
    c = F.col(column)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < F.lit(min_value))
    if max_value is not None:
        cond = cond | (c > F.lit(max_value))
    return c.isNotNull() & cond


def check_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Rows with a value below ``min_value`` or above ``max_value``; NULL passes."""
    return df.where(range_violation(column, min_value, max_value))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per key tuple on two or more rows (NULLs group together)."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def check_relationship(child: DataFrame, column: str, parent: DataFrame,
                       parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def columns_disagree(left: str, right: str) -> Column:
    """True where two columns differ, NULL counting as a value."""
    return ~F.col(left).eqNullSafe(F.col(right))



@dataclass(frozen=True)
class Rule:
    """One declared rule; ``columns`` are staged names."""

    rule_id: int
    model: str
    check_kind: str
    columns: tuple[str, ...]
    accepted_values: tuple[str, ...] = ()
    min_value: float | None = None
    max_value: float | None = None
    parent_model: str | None = None
    parent_column: str | None = None

    @property
    def row_level(self) -> bool:
        return self.check_kind in ROW_LEVEL_KINDS


ROW_LEVEL_KINDS = {"not_null", "accepted_values", "accepted_range", "columns_agree"}


def _none_if_nan(x):
    return None if x is None or x != x else x


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Rule objects from a rules table (a small, declared suite)."""
    out = []
    for r in rules.orderBy("rule_id").collect():
        out.append(Rule(
            rule_id=int(r["rule_id"]), model=r["model"], check_kind=r["check_kind"],
            columns=tuple(r["columns"] or ()),
            accepted_values=tuple(r["accepted_values"] or ()),
            min_value=_none_if_nan(r["min_value"]), max_value=_none_if_nan(r["max_value"]),
            parent_model=r["parent_model"], parent_column=r["parent_column"]))
    return out


def row_violation(rule: Rule) -> Column:
    """The per-row failure condition of a row-level rule."""
    col = rule.columns[0]
    if rule.check_kind == "not_null":
        return F.col(col).isNull()
    if rule.check_kind == "accepted_values":
        return F.col(col).isNotNull() & ~F.col(col).isin(list(rule.accepted_values))
    if rule.check_kind == "accepted_range":
        return range_violation(col, rule.min_value, rule.max_value)
    if rule.check_kind == "columns_agree":
        return columns_disagree(rule.columns[0], rule.columns[1])
    raise ValueError(f"{rule.check_kind} is not a row-level rule")


def _unlisted_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(rule_id, value) of each value outside its rule's accepted list; rows without any give nothing."""
    found = F.array_compact(F.array(*[
        F.when(row_violation(r), F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"),
                                          F.col(r.columns[0]).cast("string").alias("value")))
        for r in rules]))
    return df.select(F.inline(found))


def _grouped_failures(df: DataFrame, rule: Rule) -> DataFrame:
    if rule.check_kind == "unique":
        failing = check_unique(df, rule.columns[0])
    elif rule.check_kind == "unique_combination":
        failing = check_unique_combination(df, list(rule.columns))
    else:
        raise ValueError(rule.check_kind)
    return failing.agg(F.count(F.lit(1)).alias("failures"))


REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("check_kind", T.StringType()), T.StructField("columns", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("passed", T.BooleanType()),
])


def quality_report(spark: SparkSession, models: Mapping[str, DataFrame],
                   rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule_id, model, check_kind, columns, failures, passed.

    Failures are failing rows, or distinct failing values or keys for accepted_values and
    the uniqueness rules. Only values outside their list are grouped, not whole columns.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Rule]] = {}
    listed: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.row_level:
            group = listed if rule.check_kind == "accepted_values" else by_model
            group.setdefault(rule.model, []).append(rule)
    if listed:
        unlisted = reduce(DataFrame.unionByName, [_unlisted_values(models[m], r) for m, r in listed.items()])
        parts.append(unlisted.distinct().groupBy("rule_id").agg(F.count(F.lit(1)).alias("failures")))
    for model, model_rules in by_model.items():
        counts = models[model].agg(*[F.count_if(row_violation(r)).alias(f"r{r.rule_id}")
                                     for r in model_rules])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"),
                     F.col(f"r{r.rule_id}").cast("long").alias("failures"))
            for r in model_rules])).alias("x")).select("x.*")
        parts.append(stacked)
    for rule in rules:
        if rule.row_level:
            continue
        df = models[rule.model]
        if rule.check_kind == "relationships":
            failing = check_relationship(df, rule.columns[0], models[rule.parent_model],
                                         rule.parent_column)
            counted = failing.agg(F.count(F.lit(1)).alias("failures"))
        else:
            counted = _grouped_failures(df, rule)
        parts.append(counted.select(F.lit(rule.rule_id).cast("long").alias("rule_id"),
                                    F.col("failures").cast("long")))
    counts = reduce(DataFrame.unionByName, parts)
    meta = spark.createDataFrame(
        [(r.rule_id, r.model, r.check_kind, ",".join(r.columns)) for r in rules],
        "rule_id long, model string, check_kind string, columns string")
    return (meta.join(counts, "rule_id", "left").withColumn("failures", F.coalesce("failures", F.lit(0)))
            .select("rule_id", "model", "check_kind", "columns", "failures",
                    (F.col("failures") == 0).alias("passed")))


def repair_spellings(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows with listed values restored, and ``repaired_columns``: the changed columns' names.

    A value outside its column's accepted list that equals exactly one listed value, but
    for the case of A-Z and surrounding white space, becomes that value. All else stays.
    """
    listed: dict[str, list[str]] = {}
    for rule in rules:
        if rule.check_kind == "accepted_values":
            listed.setdefault(rule.columns[0], []).extend(rule.accepted_values)
    repaired = {}
    for column, values in sorted(listed.items()):
        value, values = F.col(column), sorted(set(values))
        alike = F.array_compact(F.array(*[
            F.when(fold_ascii(value) == fold_ascii(F.lit(v)), F.lit(v)) for v in values]))
        repaired[column] = F.when(~value.isin(values) & (F.size(alike) == 1), F.get(alike, F.lit(0)))
    names = [F.when(new.isNotNull(), F.lit(column)) for column, new in repaired.items()]
    changed = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    return rows.withColumn("repaired_columns", changed).withColumns(
        {column: F.coalesce(new, F.col(column)) for column, new in repaired.items()})


def column_profile(rows: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """One row per group and column: rows, NULLs, distinct values; range and mean of numbers.

    Rows are first counted per value, so a value that fills a whole group is combined
    before the shuffle, and all columns share one pass. Texts are told apart by their
    SHA-256, which keeps long ones out of the shuffle.
    """
    def entry(column: str) -> Column:
        number = isinstance(rows.schema[column].dataType, T.NumericType)
        value = F.col(column)
        return F.struct(
            F.lit(column).alias("column_name"),
            (value.cast("string") if number else F.sha2(value, 256)).alias("key"),
            (value if number else F.lit(None)).cast("decimal(38,6)").alias("number"))

    values = rows.select(by, F.explode(F.array(*map(entry, columns))).alias("x")).select(by, "x.*")
    counted = values.groupBy(by, "column_name", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("number").alias("total"), F.min("number").alias("number"))
    known = F.sum(F.when(F.col("key").isNotNull(), F.col("n")))
    return counted.groupBy(by, "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count("key").alias("n_distinct"), F.min("number").cast("double").alias("min_value"),
        F.max("number").cast("double").alias("max_value"),
        F.try_divide(F.sum("total").cast("double"), known.cast("double")).alias("mean_value"))


def quarantine(rows: DataFrame,rules: Sequence[Rule], keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined) by the row-level rules.

    Quarantined rows carry ``failed_rules``: the ids of the rules they break,
    ascending without repeats.
    """
    row_rules = sorted((r for r in rules if r.row_level), key=lambda r: r.rule_id)
    flags = F.array_compact(F.array(*[
        F.when(F.coalesce(row_violation(r), F.lit(False)), F.lit(r.rule_id).cast("long"))
        for r in row_rules])) if row_rules else F.array().cast("array<long>")
    tagged = rows.withColumn("failed_rules", F.array_sort(F.array_distinct(flags)))
    valid = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    bad = tagged.where(F.size("failed_rules") > 0).select(*keep, "failed_rules")
    return valid, bad


@dataclass
class QualityFailure(Exception):
    """Raised after the report is written when any rule fails."""

    failed_rules: list[int] = field(default_factory=list)

    def __str__(self) -> str:
        return f"{len(self.failed_rules)} quality rule(s) failed: {self.failed_rules}"
