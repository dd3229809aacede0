"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<query>.sql`` holds the final SELECT of one query; it is appended
to ``sql/book_models.sql``, the shared CTEs that derive the current book and
its models from the raw tables ``account_records``, ``extract_files`` and
``filter_requests``. The tests run these statements with DuckDB over the same
Parquet tables and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PREFIX_FILE = "book_models.sql"


def book_models_sql() -> str:
    return (SQL_DIR / PREFIX_FILE).read_text()


def reference_sql(name: str) -> str:
    """The full statement for query ``name``."""
    return book_models_sql() + "\n" + (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != PREFIX_FILE)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_names()}
