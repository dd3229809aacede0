"""The raw extract schema and the staging names derived from it.

An extract line carries 34 source columns grouped in four sections. The landed
table keeps them under flat names that carry the section prefix; the staged
book strips the prefix (time-series columns become ``ts_*``) and drops the
redundant account-side customer id.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)

# Section prefixes of the flat landed names, and the header text each stands
# for in the original extract files ("Customer Profile.age" and so on).
SECTION_HEADERS = {
    "customer_profile_": "Customer Profile.",
    "account_activity_": "Account Activity.",
    "loan_application_summary_": "Loan Application Summary.",
    "time_series_data_": "Time Series Data.",
}

# The 34 source columns in file order, by landed name, with their types.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("transaction_description", T.StringType()),
    ("customer_profile_customer_id", T.LongType()),
    ("customer_profile_age", T.IntegerType()),
    ("customer_profile_occupation", T.StringType()),
    ("customer_profile_risk_tolerance", T.StringType()),
    ("customer_profile_investment_goals", T.StringType()),
    ("customer_profile_education_level", T.StringType()),
    ("customer_profile_marital_status", T.StringType()),
    ("customer_profile_dependents", T.IntegerType()),
    ("customer_profile_region", T.StringType()),
    ("customer_profile_financial_history", T.StringType()),
    ("customer_profile_sector", T.StringType()),
    ("customer_profile_income_level", MONEY),
    ("customer_profile_employment_history", T.StringType()),
    ("customer_profile_address", T.StringType()),
    ("account_activity_customer_id", T.LongType()),
    ("account_activity_account_id", T.LongType()),
    ("account_activity_balance", MONEY),
    ("account_activity_deposits", MONEY),
    ("account_activity_withdrawals", MONEY),
    ("account_activity_transfers", MONEY),
    ("account_activity_international_transfers", MONEY),
    ("account_activity_investments", MONEY),
    ("account_activity_account_type", T.StringType()),
    ("account_activity_transaction_threshold", MONEY),
    ("loan_application_summary_loan_amount", MONEY),
    ("loan_application_summary_loan_purpose", T.StringType()),
    ("loan_application_summary_employment_status", T.StringType()),
    ("loan_application_summary_loan_term", T.IntegerType()),
    ("loan_application_summary_interest_rate", RATE),
    ("loan_application_summary_loan_status", T.StringType()),
    ("time_series_data_dates", T.StringType()),
    ("time_series_data_transactions", T.StringType()),
    ("time_series_data_repayments", T.StringType()),
]

# Lineage columns the landing step adds to every line.
LINEAGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
]

# The customer id repeated in the account section; staging drops it.
REDUNDANT_CUSTOMER_ID = "account_activity_customer_id"
PROFILE_CUSTOMER_ID = "customer_profile_customer_id"
ACCOUNT_ID = "account_activity_account_id"


def staged_name(raw_name: str) -> str:
    """Staged name of a landed column: the section prefix is stripped."""
    if raw_name.startswith("time_series_data_"):
        return "ts_" + raw_name[len("time_series_data_"):]
    for prefix in SECTION_HEADERS:
        if raw_name.startswith(prefix):
            return raw_name[len(prefix):]
    return raw_name


def source_header(raw_name: str) -> str:
    """Header text of a landed column in the original namespaced extract."""
    for prefix, header in SECTION_HEADERS.items():
        if raw_name.startswith(prefix):
            return header + raw_name[len(prefix):]
    return raw_name.replace("_", " ").title()


RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
LANDED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LINEAGE_COLUMNS] + list(RAW_SCHEMA.fields))

# Staged columns in order, with the landed column each comes from.
STAGED_COLUMNS: list[tuple[str, str, T.DataType]] = [
    (staged_name(n), n, t) for n, t in RAW_COLUMNS if n != REDUNDANT_CUSTOMER_ID
]
STAGED_SCHEMA = T.StructType([T.StructField(s, t, True) for s, _, t in STAGED_COLUMNS])

DIMENSIONS = ("risk_tolerance", "region", "account_type")

# Accepted enum values declared for the staged book.
ACCEPTED_ACCOUNT_TYPES = ["checking", "savings", "credit", "investment"]
ACCEPTED_RISK_TOLERANCES = ["Low", "Medium", "High"]
ACCEPTED_LOAN_STATUSES = ["approved", "pending", "rejected"]
ENUM_LISTS = {
    "account_type": ACCEPTED_ACCOUNT_TYPES,
    "risk_tolerance": ACCEPTED_RISK_TOLERANCES,
    "loan_status": ACCEPTED_LOAN_STATUSES,
}


def missing_raw_columns(schema: T.StructType) -> list[str]:
    """Raw columns absent from a schema, or present with another type."""
    have = {f.name: f.dataType for f in schema.fields}
    return [n for n, t in RAW_COLUMNS if n not in have or have[n] != t]
