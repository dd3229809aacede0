"""A loan-decision model: learn approved versus rejected, score pending applications.

Training and scoring are MLlib stages (distributed logistic regression on
one-hot profile descriptors and scaled account measures). Enum labels are
folded (case and edge blanks) before use, so 'APPROVED ' counts as approved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import fold

CATEGORICAL = ["risk_tolerance", "account_type", "employment_status", "education_level",
               "marital_status", "sector", "loan_purpose", "financial_history",
               "investment_goals", "occupation"]
NUMERIC = ["age", "dependents", "income_level", "balance", "deposits", "withdrawals",
           "transfers", "international_transfers", "investments", "transaction_threshold",
           "loan_amount", "loan_term", "interest_rate"]
SEED = 17


def features(staged: DataFrame) -> DataFrame:
    """Model inputs: folded descriptors, numeric measures as doubles, the label."""
    status = fold(F.col("loan_status"))
    return staged.select(
        "customer_id", "account_id", "loan_status",
        *[F.coalesce(fold(F.col(c)), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        F.when(status == "approved", 1.0).when(status == "rejected", 0.0).alias("label"),
        (status == "pending").alias("is_pending"))


def build_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
           for c in CATEGORICAL]
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                           outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    impute = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_im" for c in NUMERIC],
                     strategy="median")
    raw = VectorAssembler(inputCols=[f"{c}_im" for c in NUMERIC], outputCol="numeric")
    scale = StandardScaler(inputCol="numeric", outputCol="numeric_scaled")
    assemble = VectorAssembler(inputCols=["numeric_scaled"] + [f"{c}_oh" for c in CATEGORICAL],
                               outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, onehot, impute, raw, scale, assemble, lr])


def train(staged: DataFrame) -> PipelineModel:
    """Fit on applications already decided (approved or rejected)."""
    decided = features(staged).where(F.col("label").isNotNull())
    return build_pipeline().fit(decided)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "customer_id", "account_id", "loan_status", p.alias("approval_probability"),
        F.when(p >= 0.5, F.lit("approved")).otherwise(F.lit("rejected")).alias("predicted_status"))


def score_pending(staged: DataFrame) -> DataFrame:
    """Pending applications with their approval probability and predicted decision."""
    model = train(staged)
    pending = features(staged).where(F.col("is_pending"))
    return score(model, pending)


def holdout_accuracy(staged: DataFrame, test_fraction: float = 0.25) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on a held-out share of decided rows."""
    decided = features(staged).where(F.col("label").isNotNull())
    train_rows, test_rows = decided.randomSplit([1 - test_fraction, test_fraction], seed=SEED)
    model = build_pipeline().fit(train_rows)
    predicted = model.transform(test_rows)
    acc = predicted.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = train_rows.agg(F.avg("label")).first()[0] >= 0.5
    base = test_rows.agg(F.avg((F.col("label") == F.lit(1.0 if majority else 0.0))
                               .cast("double"))).first()[0]
    return float(acc or 0.0), float(base or 0.0)
