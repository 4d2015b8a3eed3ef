"""How well the risk model predicts patients it wasn't trained on, by cross-validation.

The area under the curve is exact. Examples are first counted per distinct score. The scores are then
dealt out by range, and each range starts from the totals of those below it, so no task sorts them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_cohorts.plans.risk_model import train_risk_model

FOLDS = 5


def fold_of(key: Column, folds: int = FOLDS) -> Column:
    """The fold of a patient, fixed by the first 32 bits of md5("fold:" + id); 0 without an id."""
    digest = F.substring(F.md5(F.concat(F.lit("fold:"), key)), 1, 8)
    return F.coalesce(F.conv(digest, 16, 10).cast("long") % folds, F.lit(0)).cast("int")


def log_loss(log_odds: Column, label: Column) -> Column:
    """-ln of the probability given to the actual label; finite however sure the model is."""
    towards = F.when(label == 1, log_odds).otherwise(-log_odds)
    return F.greatest(-towards, F.lit(0.0)) + F.log1p(F.exp(-F.abs(towards)))


def area_under_curve(scored: DataFrame, work: str) -> DataFrame:
    """`fold` and `auc`: the share of pairs in which the positive has the higher log-odds, ties counting half.

    `scored` has fold, label (0 or 1) and log_odds. Null for a fold with one class only.
    """
    counts = scored.groupBy("fold", "log_odds").agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"))
    # Written once, as the ranges must be the same for the totals and for the scores within them.
    counts.repartitionByRange("fold", "log_odds").withColumn("range", F.spark_partition_id()).write.parquet(work)
    counts = scored.sparkSession.read.parquet(work)
    below = Window.partitionBy("fold").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("fold", "range").agg(F.sum("negatives").alias("n"))
    totals = totals.select("fold", "range", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("before"))
    lower = Window.partitionBy("fold", "range").orderBy("log_odds").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("lower", F.coalesce(F.sum("negatives").over(lower), F.lit(0))).join(totals, ["fold", "range"])
    won = F.sum(F.col("positives").cast("double") * (F.col("before") + F.col("lower") + F.col("negatives") / 2))
    pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked.groupBy("fold").agg(F.try_divide(won, pairs).alias("auc"))


def evaluate_risk_model(examples: DataFrame, work: str, folds: int = FOLDS) -> DataFrame:
    """One row per fold: its examples, positives, mean log loss and area under the curve.

    `examples` has patient_id, the features and label. Each fold is scored by a model of the others;
    raises TrainingError when those hold one class only.
    """
    spark = examples.sparkSession
    examples.withColumn("fold", fold_of(F.col("patient_id"), folds)).write.parquet(f"{work}/examples")
    examples = spark.read.parquet(f"{work}/examples")
    parts = []
    for (fold,) in sorted(examples.select("fold").distinct().collect()):
        model = train_risk_model(examples.where(F.col("fold") != fold))
        scored = model.pipeline.transform(examples.where(F.col("fold") == fold))
        parts.append(scored.select("fold", "label", vector_to_array("rawPrediction")[1].alias("log_odds")))
    if not parts:
        return spark.createDataFrame([], "fold int, examples long, positives long, log_loss double, auc double")
    reduce(DataFrame.unionByName, parts).write.parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    measures = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg(log_loss(F.col("log_odds"), F.col("label"))).alias("log_loss"),
    )
    return measures.join(area_under_curve(scored, f"{work}/counts"), "fold")
