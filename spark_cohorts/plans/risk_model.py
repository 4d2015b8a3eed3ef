"""Training, saving, loading and applying the patient risk model.

The model is one MLlib `PipelineModel`:

1. a `SQLTransformer` that standardises the three features with the training means and
   population deviations (written into the statement, so they are saved with the model),
2. a `VectorAssembler`,
3. a `LogisticRegression` fitted on the standardised features.

The fit minimises the summed logistic loss plus half the squared norm of the weights, with
an unpenalised intercept. MLlib averages the loss over n rows, so `regParam = 1/n` and
`standardization=False` give the same minimiser. Gradients are computed on the executors;
the driver only steps the optimiser over four numbers.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_cohorts.operators.features import FEATURES

PROBABILITY = "probability"
TOLERANCE = 1e-10
MAX_ITERATIONS = 500


class TrainingError(ValueError):
    """No model was found, for example because the fit didn't reach its minimum within the iterations allowed."""


class UndefinedModelError(TrainingError):
    """The examples define no model: they hold one label class only, or no known age."""


@dataclass(frozen=True)
class RiskModel:
    pipeline: PipelineModel
    means: dict[str, float]
    stds: dict[str, float]
    coefficients: dict[str, float]
    intercept: float

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [(name, weight, self.means[name], self.stds[name]) for name, weight in self.coefficients.items()]
        rows.append(("intercept", self.intercept, None, None))
        return spark.createDataFrame(rows, "term string, coefficient double, mean double, std double")


def _double_literal(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def scaling_stage(means: dict[str, float], stds: dict[str, float]) -> SQLTransformer:
    """Standardise each feature as (x - mean) / std with fixed training statistics."""
    scaled = ", ".join(
        f"(CAST({name} AS DOUBLE) - {_double_literal(means[name])}) / {_double_literal(stds[name])} AS {name}_z"
        for name in means
    )
    return SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__")


def train_risk_model(
    examples: DataFrame, label: str = "label", max_iterations: int = MAX_ITERATIONS, features: Sequence[str] = FEATURES
) -> RiskModel:
    """Fit the standardised logistic regression on all example rows.

    `examples` holds the features, `age` among them, and a 0/1 label column. Raises UndefinedModelError
    when the labels hold one class only or no example has an age, and TrainingError when the fit hasn't
    converged after `max_iterations`.
    """
    data = examples.select(*features, F.col(label).cast("double").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        aggs = [F.count(F.lit(1)).alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi"), F.count("age").alias("aged")]
        for name in features:
            aggs += [F.avg(name).alias(f"{name}__mean"), F.stddev_pop(name).alias(f"{name}__std")]
        summary = data.agg(*aggs).first()
        if summary["n"] == 0 or summary["aged"] == 0:
            raise UndefinedModelError("no example has a known age")
        if summary["lo"] == summary["hi"]:
            raise UndefinedModelError(f"labels hold a single class ({summary['lo']})")
        means = {name: float(summary[f"{name}__mean"]) for name in features}
        stds = {name: float(summary[f"{name}__std"]) or 1.0 for name in features}
        pipeline = Pipeline(
            stages=[
                scaling_stage(means, stds),
                VectorAssembler(inputCols=[f"{name}_z" for name in features], outputCol="features"),
                LogisticRegression(
                    featuresCol="features",
                    labelCol="label",
                    regParam=1.0 / summary["n"],
                    elasticNetParam=0.0,
                    standardization=False,
                    fitIntercept=True,
                    tol=TOLERANCE,
                    maxIter=max_iterations,
                ),
            ]
        )
        fitted = pipeline.fit(data)
    finally:
        data.unpersist()
    lr = fitted.stages[-1]
    if lr.summary.totalIterations >= max_iterations:
        raise TrainingError(f"the fit hasn't converged after {max_iterations} iterations")
    weights = lr.coefficients.toArray().tolist()
    return RiskModel(fitted, means, stds, dict(zip(features, weights, strict=True)), float(lr.intercept))


def save_risk_model(model: RiskModel, path: str) -> None:
    """Save the pipeline, scaling statistics included, replacing an earlier model at `path`."""
    model.pipeline.write().overwrite().save(path)


def load_risk_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline in the given session."""
    return PipelineModel.read().session(spark).load(path)


def positive_probability(pipeline: PipelineModel, rows: DataFrame, output: str = "risk_score") -> DataFrame:
    """`rows` (with the three feature columns) plus the probability of label 1 as `output`.

    The result lies strictly between 0 and 1, also where rounding would reach either.
    """
    keep = rows.columns
    scored = pipeline.transform(rows)
    probability = vector_to_array(F.col(PROBABILITY))[1]
    inside = F.greatest(F.least(probability, F.lit(math.nextafter(1.0, 0.0))), F.lit(sys.float_info.min))
    return scored.select(*keep, inside.alias(output))
