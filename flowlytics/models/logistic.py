"""Logistic regression over a few numeric features, returned as a probability column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums across partitions vary slightly between runs. Rounding the weights to this
# many decimals makes the scores reproducible.
_DECIMALS = 5

# Log-odds are clipped to this bound, so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 12.0


def smoothed_log_odds(
    positives: Column, trials: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the log-odds of a rate smoothed towards ``prior`` by ``prior_weight`` pseudocounts."""
    positives = F.coalesce(positives, F.lit(0))
    trials = F.coalesce(trials, F.lit(0))
    return F.log(
        (positives + prior_weight * prior)
        / (trials - positives + prior_weight * (1 - prior))
    )


def fit_logistic_regression(
    training: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as a column expression.

    If the training data doesn't contain both classes, return the smoothed positive rate instead.
    """
    num_rows, num_positives = training.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training)
    examples = assembled.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=10 / num_rows, maxIter=50, tol=1e-5).fit(
        examples
    )

    weights = model.coefficients.toArray().round(_DECIMALS)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(feature_cols, weights, strict=True)
    )
    logit = sum(terms, F.lit(round(model.intercept, _DECIMALS)))
    return 1 / (
        1
        + F.exp(
            -F.least(F.greatest(logit, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS))
        )
    )
