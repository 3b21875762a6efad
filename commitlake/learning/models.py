"""Regularised linear models trained on a `features` array column and a `label` column.

The models have a unique optimum and use no sampling, so predictions do not depend on partitioning.
Predictions are rounded to six decimals, far coarser than any error from floating-point summation order.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

DECIMALS = 6


def with_probability(
    df: DataFrame, train_df: DataFrame, output_column: str, reg_param: float
) -> DataFrame:
    """Fit a logistic regression and add the probability of label 1, or 0.5 if `train_df` is empty."""
    if train_df.isEmpty():
        return df.withColumn(output_column, lit(0.5))
    model = LogisticRegression(family="binomial", regParam=reg_param, maxIter=50).fit(
        _vectorize_features(train_df)
    )
    return df.withColumn(
        output_column, expr(f"round(1 / (1 + exp(-{_margin_expr(model)})), {DECIMALS})")
    )


def with_prediction(
    df: DataFrame, train_df: DataFrame, output_column: str, reg_param: float
) -> DataFrame:
    """Fit a least-squares regression and add its prediction, or null if `train_df` is empty."""
    if train_df.isEmpty():
        return df.withColumn(output_column, lit(None).cast("double"))
    model = LinearRegression(solver="normal", regParam=reg_param).fit(
        _vectorize_features(train_df)
    )
    return df.withColumn(
        output_column, expr(f"round({_margin_expr(model)}, {DECIMALS})")
    )


def _margin_expr(model: LogisticRegressionModel | LinearRegressionModel) -> str:
    """Build SQL for the model's linear predictor, so that scoring sends only the coefficients to executors."""
    weights = ", ".join(f"{weight}D" for weight in model.coefficients.toArray())
    terms = (
        f"zip_with(features, array({weights}), (feature, weight) -> feature * weight)"
    )
    return f"aggregate({terms}, double('{model.intercept}'), (total, term) -> total + term)"


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
