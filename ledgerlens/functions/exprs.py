"""Column-expression helpers shared by the jobs. All stay JVM-side."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Concentration bands of a Gini coefficient, as upper bounds (exclusive) in
# ascending order; at or above the last bound the band is extreme.
CONCENTRATION_BANDS = [
    (0.35, "Relatively even distribution"),
    (0.55, "Moderate concentration"),
    (0.70, "High concentration"),
]
TOP_BAND = "Extreme concentration"
MISSING = "-"
CURRENCY = "$"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in doubles; NULL for a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(x: Column) -> Column:
    """Mean skipping NULLs, as a double from the exact (decimal) sum.

    Spark's decimal ``avg`` keeps only six decimals; dividing the exact sum by
    the count in double precision does not.
    """
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def concentration_band(gini: Column) -> Column:
    """Band label of a Gini value; NULL or NaN gives '-'."""
    expr = F.when(gini.isNull() | F.isnan(gini), F.lit(MISSING))
    for bound, label in CONCENTRATION_BANDS:
        expr = expr.when(gini < bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def _pattern_number(x: Column, pattern: str) -> Column:
    # SQL format_number with a pattern: half-even rounding, no grouping for '0.00'.
    return F.call_function("format_number", x, F.lit(pattern))


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x.cast("double"))


def format_money(x: Column) -> Column:
    """'$1,234' / '$-1,234': whole units, half to even, comma groups; '-' if missing."""
    return F.when(_missing(x), F.lit(MISSING)).otherwise(
        F.concat(F.lit(CURRENCY), F.format_number(x, 0)))


def format_rate_pct(x: Column, decimals: int = 2) -> Column:
    """A fraction shown as percent with fixed decimals and no separators."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.when(_missing(x), F.lit(MISSING)).otherwise(
        F.concat(_pattern_number(x.cast("double") * 100, pattern), F.lit("%")))


def format_count(x: Column) -> Column:
    """An integer with comma thousands separators; '-' if missing."""
    return F.when(x.isNull(), F.lit(MISSING)).otherwise(F.format_number(x.cast("long"), 0))


def format_fixed(x: Column, decimals: int = 3) -> Column:
    """A number with fixed decimals (such as a Gini to three places)."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.when(_missing(x), F.lit(MISSING)).otherwise(_pattern_number(x.cast("double"), pattern))


def text_or_dash(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit(MISSING))


def fold(x: Column) -> Column:
    """Case- and surrounding-white-space-insensitive form of a string."""
    return F.lower(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))


def fold_ascii(x: Column) -> Column:
    """A string without surrounding white space and with A-Z, no other letters, lower-cased."""
    return F.translate(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""), string.ascii_uppercase,
                       string.ascii_lowercase)


def decile_label(d: Column) -> Column:
    """'D1' .. 'D10' labels of decile numbers."""
    return F.when(d.isNull(), F.lit(MISSING)).otherwise(F.concat(F.lit("D"), d.cast("string")))
