"""Dashboard request log: retries, canonical selections and their answers.

A request selects a segment by three lists (risk tiers, regions, account
types). Requests are answered per distinct canonical selection, not per
request: many requests share a selection (a wallboard cycles a few views), so
each segment is computed once and joined back to its requests. The log itself
is shuffled as pairs of numbers only: each distinct combination of lists gets a
number first.

Answering a selection uses the book's cells (distinct risk/region/type
triples). Additive measures are summed from per-cell totals; the
concentration measures rank the merged balance histogram of the selection's
cells with the exact distributed rank.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.exprs import fold, safe_ratio
from ledgerlens.operators.cell_concentration import cell_structures, selection_concentration
from ledgerlens.operators.concentration import concentration_from_runs, value_runs
from ledgerlens.operators.ranking import SortKey, weighted_rank
from ledgerlens.operators.segments import filter_options
from ledgerlens.session import write_scratch

BALANCE_SUM = T.DecimalType(28, 2)
FLOW_SUM = T.DecimalType(29, 2)

# Request list columns and the book dimension each one filters.
LIST_DIMENSIONS = {
    "risk_tolerances": "risk_tolerance",
    "regions": "region",
    "account_types": "account_type",
}
SELECTION = list(LIST_DIMENSIONS)
ANSWER_COLUMNS = ["accounts", "total_balance", "total_loan_amount",
                  "weighted_avg_interest_rate", "avg_net_flow", "total_net_flow",
                  "top_10_share", "gini"]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: retries repeat the identical row."""
    return requests.dropDuplicates(["request_id"])


# Dimensions with more options than this are compared by a join, not as literals.
MAX_OPTIONS = 10_000
# Up to this many distinct combinations of lists are broadcast to the log; more are shuffled.
BROADCAST_LISTS = 100_000


def option_lists(metrics: DataFrame) -> dict[str, list[str]]:
    """Filter options per dimension, as the dashboard loads them once.

    A dimension with more than MAX_OPTIONS has no entry: its options stay a table.
    """
    opts = filter_options(metrics)
    sizes = {r["dimension"]: r["count"] for r in opts.groupBy("dimension").count().collect()}
    out: dict[str, list[str]] = {d: [] for d in LIST_DIMENSIONS.values() if sizes.get(d, 0) <= MAX_OPTIONS}
    for r in opts.where(F.col("dimension").isin(list(out))).collect():
        out[r["dimension"]].append(r["value"])
    return {d: sorted(v) for d, v in out.items()}


def drop_full_lists(requests: DataFrame, options: DataFrame, column: str) -> DataFrame:
    """Requests with ``column`` NULL where it names every row of ``options`` (value).

    Only lists at least as long as the options can do so; those alone are joined.
    """
    count = options.count()
    long_lists = requests.where(F.size(F.array_distinct(column)) >= count).select(column).distinct()
    full = (long_lists.select(column, F.explode(F.array_distinct(column)).alias("value")).join(options, "value")
            .groupBy(column).agg(F.count(F.lit(1)).alias("named")).where(F.col("named") == count)
            .select(column, F.lit(True).alias("is_full")))
    return (requests.join(full, column, "left")
            .withColumn(column, F.when(F.col("is_full").isNull(), F.col(column))).select(*requests.columns))


def _string_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>") if values \
        else F.array().cast("array<string>")


def canonical_list(listed: Column, options: Column | None) -> Column:
    """NULL for no filter (NULL, empty, or covering every option if given); else sorted distinct."""
    distinct = F.array_sort(F.array_distinct(listed))
    covers = F.size(F.array_except(options, distinct)) == 0 if options is not None else F.lit(False)
    return (F.when(listed.isNull() | (F.size(listed) == 0), F.lit(None))
            .when(covers, F.lit(None))
            .otherwise(distinct))


def normalize_selection(requests: DataFrame, metrics: DataFrame,
                        options: dict[str, list[str]] | None = None) -> DataFrame:
    """Canonical selection per distinct request (extra request columns kept).

    ``options`` defaults to the book's filter options (see :func:`option_lists`).
    """
    return canonical_selections(dedupe_requests(requests), metrics, options)


def canonical_selections(reqs: DataFrame, metrics: DataFrame,
                         options: dict[str, list[str]] | None = None) -> DataFrame:
    """The rows with their three lists made canonical."""
    opts = options if options is not None else option_lists(metrics)
    for c, d in LIST_DIMENSIONS.items():
        if d not in opts:
            reqs = drop_full_lists(reqs, filter_options(metrics, [d]).select("value"), c)
    return reqs.select(
        *[c for c in reqs.columns if c not in LIST_DIMENSIONS],
        *[canonical_list(F.col(c), _string_array(opts[d]) if d in opts else None).alias(c)
          for c, d in LIST_DIMENSIONS.items()])


def selection_counts(normalized: DataFrame) -> DataFrame:
    """Distinct canonical selections with the number of requests asking for each."""
    return normalized.groupBy(*SELECTION).agg(F.count(F.lit(1)).alias("n_requests"))


def listed_selections(requests: DataFrame, metrics: DataFrame,
                      options: dict[str, list[str]] | None = None) -> DataFrame:
    """Each distinct combination of lists: list_id, the lists as sent (``listed_*``) and canonical."""
    sent = [F.col(c).alias(f"listed_{c}") for c in SELECTION]
    lists = canonical_selections(requests.select(*sent, *SELECTION).distinct(), metrics, options)
    return write_scratch(lists.withColumn("list_id", F.monotonically_increasing_id()), "request-lists")


def broadcast_lists(by_list: DataFrame, lists: DataFrame) -> DataFrame:
    """``by_list``, a table by list_id, marked for broadcast unless there are too many lists."""
    return F.broadcast(by_list) if lists.count() <= BROADCAST_LISTS else by_list


def numbered_requests(requests: DataFrame, lists: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """(request_id, list_id) of each row of the log, retries included.

    With ``keep_unknown``, requests whose lists have no number stay and carry their lists.
    """
    sent = broadcast_lists(lists.select("list_id", *[f"listed_{c}" for c in SELECTION]), lists)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"listed_{c}")) for c in SELECTION])
    joined = requests.select("request_id", *SELECTION).join(sent, same, "left" if keep_unknown else "inner")
    unknown = [F.when(F.col("list_id").isNull(), F.col(c)).alias(c) for c in SELECTION]
    return joined.select("request_id", "list_id", *(unknown if keep_unknown else []))


def book_cells(metrics: DataFrame) -> DataFrame:
    """Additive measures per cell (risk, region, type), NULL values their own cells."""
    dims = list(LIST_DIMENSIONS.values())
    return metrics.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").alias("sum_balance"),
        F.sum("loan_amount").alias("sum_loan"),
        F.sum(F.col("interest_rate") * F.col("balance")).alias("sum_rate_balance"),
        F.sum("net_flow").alias("sum_net_flow"),
        F.count("net_flow").alias("n_net_flow"))


def selection_cells(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """Pairs (selection, cell) of every cell a selection covers.

    Selections are split by which dimensions they constrain; each group joins
    the cells on exactly those dimensions, after exploding the listed values.
    So no pair outside the selection is ever formed, and an unconstrained
    dimension matches every cell, NULL values included.
    """
    dims = list(LIST_DIMENSIONS.items())
    cell_keys = cells.select(*[d for _, d in dims]).distinct()
    parts = []
    for pattern in product([False, True], repeat=len(dims)):
        constrained = [(c, d) for (c, d), on in zip(dims, pattern) if on]
        cond = F.lit(True)
        for (c, _), on in zip(dims, pattern):
            cond = cond & (F.col(c).isNotNull() if on else F.col(c).isNull())
        part = selections.where(cond)
        for c, d in constrained:
            part = part.withColumn(f"_v_{d}", F.explode(F.col(c)))
        if constrained:
            on_cols = [F.col(f"_v_{d}") == F.col(d) for _, d in constrained]
            joined = part.join(cell_keys, reduce(lambda a, b: a & b, on_cols), "inner")
        else:
            # Only the one all-NULL selection lands here; it covers every cell.
            joined = part.withColumn("_all", F.lit(0)).join(
                cell_keys.withColumn("_all", F.lit(0)), "_all").drop("_all")
        parts.append(joined.select(*selections.columns, *[d for _, d in dims]))
    return reduce(DataFrame.unionByName, parts)


def merge_unnamed_values(metrics: DataFrame, selections: DataFrame) -> DataFrame:
    """The metrics with NULL for every dimension value that no selection lists.

    A selection either lists values of a dimension or takes all of them, so it treats
    unlisted values like NULL. Rare spellings in the book then make no cells of their own.
    """
    merged = {}
    for c, d in LIST_DIMENSIONS.items():
        listed = selections.select(F.explode(c).alias(d)).distinct()
        named = [r[d] for r in metrics.select(d).distinct().join(listed, d, "left_semi").limit(MAX_OPTIONS + 1).collect()]
        if len(named) <= MAX_OPTIONS:
            merged[d] = F.when(F.col(d).isin(named), F.col(d))
    return metrics.withColumns(merged)


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def selection_ids(selections: DataFrame) -> DataFrame:
    """Distinct canonical selections numbered 0..S-1 (a compact join key)."""
    keys = selections.select(*SELECTION).distinct()
    ranked = weighted_rank(keys, [SortKey(c) for c in SELECTION])
    return ranked.select(*SELECTION, F.col("rank_before").alias("sel_id"))


@dataclass
class PreparedBook:
    """Per-book inputs of request answering, built once and reused.

    A stream answers every micro-batch against the same book, so its cell
    totals and cell structures are computed once, not per batch.
    """

    cells: DataFrame
    structures: dict | None
    options: dict[str, list[str]]


def prepare_book(metrics: DataFrame, method: str = "cells") -> PreparedBook:
    dims = list(LIST_DIMENSIONS.values())
    cells = book_cells(metrics).persist(StorageLevel.MEMORY_AND_DISK)
    structures = cell_structures(metrics, dims) if method == "cells" else None
    return PreparedBook(cells, structures, option_lists(metrics))


def answer_selections(selections: DataFrame, metrics: DataFrame, method: str = "cells",
                      prepared: PreparedBook | None = None, **rank_options) -> DataFrame:
    """Headline and concentration figures for each distinct selection.

    ``selections`` holds the three canonical list columns (plus any extra
    columns, carried through). A selection covering no rows gets accounts 0
    and NULL elsewhere. Selections are numbered first, so the heavy joins,
    aggregations and the ranking key on one long instead of three arrays.

    ``method`` picks how top share and Gini are found: ``"cells"`` combines
    per-cell structures (see :mod:`ledgerlens.operators.cell_concentration`)
    and falls back to ``"ranked"`` (rank every selection's merged balances)
    when the book has more cells than that method broadcasts. Without a prepared
    book, only values that the selections list make cells.
    """
    dims = list(LIST_DIMENSIONS.values())
    # Each of these is read many times: written once, they keep later plans small.
    ids = write_scratch(selection_ids(selections), "selection-ids")
    if prepared is None:
        metrics = merge_unnamed_values(metrics, selections)
    cells = prepared.cells if prepared is not None else write_scratch(book_cells(metrics), "book-cells")
    pairs = write_scratch(selection_cells(ids, cells).select("sel_id", *dims), "selection-cells")

    p, c = pairs.alias("p"), cells.alias("c")
    matched = p.join(c, _null_safe(p, c, dims))
    overview = matched.groupBy(F.col("p.sel_id").alias("sel_id")).agg(
        F.sum("c.accounts").alias("accounts"),
        F.sum("c.sum_balance").cast(BALANCE_SUM).alias("total_balance"),
        F.sum("c.sum_loan").cast(BALANCE_SUM).alias("total_loan_amount"),
        safe_ratio(F.sum("c.sum_rate_balance"), F.sum("c.sum_balance"))
        .alias("weighted_avg_interest_rate"),
        safe_ratio(F.sum("c.sum_net_flow"), F.sum("c.n_net_flow")).alias("avg_net_flow"),
        F.sum("c.sum_net_flow").cast(FLOW_SUM).alias("total_net_flow"))

    if prepared is not None:
        structures = prepared.structures
    else:
        structures = cell_structures(metrics, dims) if method == "cells" else None
    if structures is not None:
        ids_ = structures["ids"].alias("ci")
        sel_cells = pairs.alias("pc").join(
            ids_, reduce(lambda a, b: a & b, [F.col(f"pc.{d}").eqNullSafe(F.col(f"ci.{d}"))
                                              for d in dims])).select(
            F.col("pc.sel_id").alias("sel_id"), F.col("ci.cell_id").alias("cell_id"))
        conc = selection_concentration(sel_cells, structures)
    else:
        conc = _ranked_concentration(pairs, metrics, dims, **rank_options)

    answered = (ids.join(overview, "sel_id", "left").join(conc, "sel_id", "left")
                .select(*SELECTION,
                        F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
                        *ANSWER_COLUMNS[1:]))
    base, a = selections, answered.alias("a")
    return base.join(a, _null_safe(base, a, SELECTION), "left").select(
        base["*"], *[F.col(f"a.{m}") for m in ANSWER_COLUMNS])


def _ranked_concentration(pairs: DataFrame, metrics: DataFrame, dims: list[str],
                          **rank_options) -> DataFrame:
    """Top share and Gini per selection by ranking each selection's merged balances.

    Used when the book has too many cells for the cell-pair method; its work
    is the sum over selections of their distinct balances.
    """
    hist = (metrics.where(F.col("balance").isNotNull() & (F.col("balance") >= 0))
            .groupBy(*dims, "balance").agg(F.count(F.lit(1)).alias("c")))
    p2, h = pairs.alias("p2"), hist.alias("h")
    merged = (p2.join(h, _null_safe(p2, h, dims))
              .groupBy(F.col("p2.sel_id").alias("sel_id"), F.col("h.balance").alias("balance"))
              .agg(F.sum("h.c").alias("c"))
              .withColumn("wv", F.col("balance") * F.col("c")))
    runs = (weighted_rank(merged, [SortKey("balance")], weight="c", by=["sel_id"],
                          **rank_options)
            .withColumnRenamed("rank_before", "s").withColumnRenamed("group_weight", "n"))
    return concentration_from_runs(runs, "balance", ["sel_id"]).select(
        "sel_id", "top_10_share", "gini")


def selection_answers(requests: DataFrame, metrics: DataFrame, method: str = "cells",
                      **rank_options) -> DataFrame:
    """Each distinct canonical selection once, with n_requests and its answers."""
    lists = listed_selections(requests, metrics)
    asked = dedupe_requests(numbered_requests(requests, lists)).groupBy("list_id").agg(
        F.count(F.lit(1)).alias("n_requests"))
    counted = write_scratch(lists.join(asked, "list_id").groupBy(*SELECTION).agg(
        F.sum("n_requests").alias("n_requests")), "selection-counts")
    return answer_selections(counted, metrics, method, **rank_options).select(
        *SELECTION, "n_requests", *ANSWER_COLUMNS)


def answer_requests(requests: DataFrame, metrics: DataFrame,
                    options: dict[str, list[str]] | None = None, method: str = "cells",
                    prepared: PreparedBook | None = None, distinct: bool = False,
                    **rank_options) -> DataFrame:
    """One answer row per distinct request_id.

    ``distinct`` tells that the requests hold no retries, so none are looked for.
    """
    if prepared is not None and options is None:
        options = prepared.options
    lists = listed_selections(requests, metrics, options)
    n = lists.alias("n")
    a = answer_selections(lists.select(*SELECTION).distinct(), metrics, method, prepared,
                          **rank_options).alias("a")
    answers = write_scratch(n.join(a, _null_safe(n, a, SELECTION), "left").select(
        F.col("n.list_id"), *[F.col(f"a.{m}") for m in ANSWER_COLUMNS]), "list-answers")
    asked = numbered_requests(requests, lists)
    return (asked if distinct else dedupe_requests(asked)).join(
        broadcast_lists(answers, lists), "list_id").select("request_id", *ANSWER_COLUMNS)


def session_activity(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per session: requests, first client time, last arrival, distinct selections.

    Distinct selections are counted by a two-level aggregate (session and
    selection, then session), so the always-on session that sends a tenth of
    the log is combined map-side rather than collected in one task.
    """
    norm = normalize_selection(requests, metrics)
    per_sel = norm.groupBy("session_id", *SELECTION).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("requested_at").alias("_first"),
        F.max("received_at").alias("_last"))
    return per_sel.groupBy("session_id").agg(
        F.sum("_n").cast("long").alias("requests"),
        F.min("_first").alias("first_requested_at"),
        F.max("_last").alias("last_received_at"),
        F.count(F.lit(1)).cast("long").alias("distinct_selections"))


def popular_selections(requests: DataFrame, metrics: DataFrame, top: int = 20) -> DataFrame:
    """Most requested canonical selections: rank <= top, ties at the cut kept.

    rank = 1 + number of selections with a strictly larger count. The cut is
    found from the top ``top`` counts (a bounded take-ordered), so only the
    selections at or above it are ranked.
    """
    counts = selection_counts(normalize_selection(requests, metrics))
    leaders = counts.select("n_requests").orderBy(F.desc("n_requests")).limit(top)
    cut = leaders.agg(F.min("n_requests")).first()[0]
    if cut is None:
        return counts.select(F.lit(None).cast("long").alias("rank"), *SELECTION,
                             F.col("n_requests").cast("long")).limit(0)
    kept = counts.where(F.col("n_requests") >= F.lit(cut))
    # At most ``top`` distinct counts reach the cut: a bounded table to rank.
    levels = kept.groupBy("n_requests").agg(F.count(F.lit(1)).alias("_ties"))
    ranked = weighted_rank(levels.withColumn("_neg", -F.col("n_requests")),
                           [SortKey("_neg")], weight="_ties")
    ranks = ranked.select("n_requests", (F.col("rank_before") + 1).alias("rank"))
    return kept.join(F.broadcast(ranks), "n_requests").select(
        F.col("rank").cast("long"), *SELECTION, F.col("n_requests").cast("long"))


def _exploded_values(requests: DataFrame) -> DataFrame:
    """(dimension, value, request_id): each listed value once per request."""
    reqs = dedupe_requests(requests)
    parts = [reqs.select("request_id", F.lit(d).alias("dimension"),
                         F.explode(F.array_distinct(F.col(c))).alias("value"))
             for c, d in LIST_DIMENSIONS.items()]
    return reduce(DataFrame.unionByName, parts)


def unknown_filter_values(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Listed values matching no option of their dimension, with a likely meaning."""
    opts = filter_options(metrics)
    listed = _exploded_values(requests).where(F.col("value").isNotNull())
    unknown = listed.join(opts, ["dimension", "value"], "left_anti")
    counted = unknown.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_requests"))
    folded = opts.select("dimension", F.col("value").alias("option"),
                         fold(F.col("value")).alias("_folded"))
    u = counted.withColumn("_folded", fold(F.col("value")))
    guesses = (u.join(folded, ["dimension", "_folded"], "left")
               .groupBy("dimension", "value", "n_requests")
               .agg(F.count("option").alias("_m"), F.first("option", ignorenulls=True)
                    .alias("_o")))
    return guesses.select("dimension", "value", F.col("n_requests").cast("long"),
                          F.when(F.col("_m") == 1, F.col("_o")).alias("canonical"))


def segment_demand(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """How many requests actively filter on each value (canonical lists only)."""
    norm = normalize_selection(requests, metrics)
    parts = [norm.select("request_id", F.lit(d).alias("dimension"),
                         F.explode(F.col(c)).alias("value"))
             for c, d in LIST_DIMENSIONS.items()]
    return (reduce(DataFrame.unionByName, parts).groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).cast("long").alias("n_requests")))
