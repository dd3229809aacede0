"""Parsing the Python-list text of the time-series columns, JVM-side.

The extract stores each series as the text of a Python list, e.g.
``['2025-04-28', '2025-05-28']``, ``[datetime.date(2025, 7, 1)]`` or
``[107.9, 36.2]``. Elements are pulled out in order with one regular
expression (a ``datetime.date(...)`` call, a quoted string, or a bare token),
then converted with ``try_`` casts so an unreadable element becomes NULL
without failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One list element: a datetime.date(...) call, a quoted string, or a bare token.
ELEMENT_PATTERN = r"datetime\.date\([^)]*\)|'[^']*'|\"[^\"]*\"|[^,\[\]\s][^,\[\]]*"
QUOTED_DATE = r"^\s*['\"](\d{4}-\d{2}-\d{2})['\"]\s*$"
DATE_CALL = r"^datetime\.date\(\s*(\d+)\s*,\s*(\d+)\s*,\s*(\d+)\s*\)$"


def list_elements(text: Column) -> Column:
    """The element texts of a Python-list string, in order (NULL stays NULL)."""
    return F.regexp_extract_all(text, F.lit(ELEMENT_PATTERN), 0)


def element_date(element: Column) -> Column:
    """A date element ('YYYY-MM-DD' or datetime.date(Y, M, D)); NULL if unreadable."""
    quoted = F.regexp_extract(element, QUOTED_DATE, 1)
    y = F.regexp_extract(element, DATE_CALL, 1)
    mo = F.regexp_extract(element, DATE_CALL, 2)
    d = F.regexp_extract(element, DATE_CALL, 3)
    called = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(mo, 2, "0"), F.lpad(d, 2, "0"))
    return (F.when(quoted != "", F.try_to_date(quoted, "yyyy-MM-dd"))
            .when(y != "", F.try_to_date(called, "yyyy-MM-dd")))


def element_number(element: Column) -> Column:
    """A numeric element as double; NULL if unreadable."""
    return F.trim(element).try_cast("double")
