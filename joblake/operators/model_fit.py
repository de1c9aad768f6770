"""Learn the board's overall relevance score from its six component scores.

The service passes ``score`` through without saying how it is formed.  An
ordinary least-squares fit of ``score`` on the six component scores (with
intercept) recovers the best affine combination.  Spark ML's normal-equation
solver aggregates the 7x7 Gram matrix over all rows in one distributed
pass; only that small matrix is solved on the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblake.functions import models as M

COMPONENTS = [n for n in M.SCORE_NAMES if n != "score"]


def fit_score_model(training: DataFrame):
    """Fit ``score ~ components`` by least squares; returns the Spark ML model."""
    assembler = VectorAssembler(inputCols=COMPONENTS, outputCol="features", handleInvalid="skip")
    lr = LinearRegression(featuresCol="features", labelCol="score", solver="normal", regParam=0.0)
    data = assembler.transform(training.filter(F.col("score").isNotNull()))
    return lr.fit(data)


def score_model_fit(training: DataFrame) -> DataFrame:
    """Per training row: ``uuid`` and ``predicted_score`` of the fitted affine model.

    The prediction is applied as a plain column expression of the learned
    coefficients, so scoring stays inside generated code.
    """
    model = fit_score_model(training)
    coef = model.coefficients.toArray().tolist()
    pred = F.lit(float(model.intercept))
    for name, c in zip(COMPONENTS, coef):
        pred = pred + F.lit(float(c)) * F.coalesce(F.col(name), F.lit(0.0))
    return training.select("uuid", pred.alias("predicted_score"))
