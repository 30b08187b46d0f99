"""What the models share: encoding of categories, and fitting that copes with thin history.

Categories with any number of values, such as hotels, are encoded by a table that is joined to the
rows. MLlib then only sees a handful of dense features, whatever the size of the market.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stayhouse.storage.scratch import materialize

RIDGE_PENALTY = 1e-4

# Distributed sums differ in their last bits between runs. Coefficients are cut off well above that.
COEFFICIENT_DIGITS = 6


def compute_category_log_odds(
    cases: DataFrame, category: str, prior_weight: float
) -> DataFrame:
    """Per value of the category, `<category>_odds`: how far its log odds lie from the overall ones.

    `cases` have a 0/1 `label` and a `weight`. Each value starts out with `prior_weight` average
    cases, which keeps rare values near 0, the figure for an unseen one.
    """
    hits = F.sum(F.col("label") * F.col("weight"))
    size = F.sum("weight")
    overall = cases.agg((hits + 1) / (size + 2)).scalar()
    counts = (
        cases.groupBy(category)
        .agg(hits.alias("hits"), size.alias("size"))
        .withColumn("overall", overall)
    )
    odds = f"(hits / overall + {prior_weight}) / ((size - hits) / (1 - overall) + {prior_weight})"
    return counts.selectExpr(category, f"round(ln({odds}), 2) AS {category}_odds")


def fit_logistic_regression(cases: DataFrame, features: Sequence[str]) -> Column:
    """Logistic regression of `label` on SQL `features`, as an expression to score any rows with."""
    cells = _group_by_features(cases, features, "label").agg(
        F.sum("weight").alias("weight")
    )
    score = _fit_linear_predictor(
        LogisticRegression(weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-8),
        cells,
        features,
    )
    return 1 / (1 + F.exp(-F.coalesce(score, F.lit(0.0))))


def fit_linear_regression(cases: DataFrame, features: Sequence[str]) -> Column:
    """Least squares of `label` on SQL `features`, as an expression; it is null without cases."""
    cells = _group_by_features(cases, features).agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    return _fit_linear_predictor(
        LinearRegression(weightCol="weight", regParam=RIDGE_PENALTY, solver="normal"),
        cells,
        features,
    )


def _value(feature: str) -> str:
    return f"coalesce(double({feature}), 0D)"


def _group_by_features(
    cases: DataFrame, features: Sequence[str], *others: str
) -> GroupedData:
    """Cases with equal features can be merged into one weighted case without changing the fit."""
    return cases.groupBy(
        F.expr(f"array({', '.join(map(_value, features))}) AS features"), *others
    )


def _fit_linear_predictor(
    estimator: Estimator, cells: DataFrame, features: Sequence[str]
) -> Column:
    """The fitted linear term as plain SQL arithmetic, which scores rows inside generated code."""
    cells = materialize(cells, "training")
    if cells.isEmpty():
        return F.lit(None).cast("double")
    model = estimator.fit(
        cells.withColumn("features", array_to_vector(F.col("features")))
    )
    terms = zip([model.intercept, *model.coefficients], ["1", *features])
    return F.expr(
        " + ".join(
            f"double('{weight:.{COEFFICIENT_DIGITS}f}') * {_value(term)}"
            for weight, term in terms
        )
    )
