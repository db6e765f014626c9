"""Whole-milk classifier: tell fat-3 readings from skim readings by
centrifuge power, processing minutes and farm.

The model is Gaussian naive Bayes trained in one aggregation pass: per class,
the count, mean and variance of power and of minutes, plus a per-farm prior
(the farm's smoothed whole-milk rate, from a grouped count). Training cost is
one scan of the labelled rows however large they grow - no iterative
optimizer - and scoring is a column expression, so it stays inside
whole-stage code generation. Labelled rows whose file_row_number is
divisible by 5 are held out and scored for accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.functions.numbers import to_decimal
from stagecraft.plans.milk import distinct_readings, with_measures
from stagecraft.session import ensure_checkpoint_dir

HOLDOUT_EVERY = 5
FEATURES = ["kwph", "minutes"]
_PRIOR_WEIGHT = 20.0
_MIN_VAR = 1e-6


def _features(df: DataFrame) -> DataFrame:
    m = with_measures(distinct_readings(df))
    return m.select(
        "file_name", "file_row_number", F.trim("farm_code").alias("farm"),
        to_decimal(F.col("centrifuge_kwph")).cast("double").alias("kwph"),
        F.col("_minutes").cast("double").alias("minutes"),
        F.when(F.col("_fat").isNotNull(), (F.col("_fat") == F.lit(3)).cast("double")).alias("label"))


def _log_density(x: Column, mean: float, var: float) -> Column:
    return F.lit(-0.5 * math.log(2 * math.pi * var)) - (x - F.lit(mean)) ** 2 / F.lit(2 * var)


def fat_model(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(scores, accuracy)``: ``scores`` has one row per reading with
    a power value (``file_name, file_row_number, p_whole, predicted_whole``);
    ``accuracy`` is one row with the held-out accuracy and its row count."""
    ensure_checkpoint_dir(df.sparkSession)
    # features are read by training, scoring and the accuracy report: compute once
    feats = _features(df).where(F.col("kwph").isNotNull()).checkpoint(eager=True)
    holdout = (F.col("file_row_number") % HOLDOUT_EVERY) == 0
    train = feats.where(F.col("label").isNotNull() & ~holdout)
    # one pass: per-class moments (2 classes x 2 features - a handful of scalars)
    moments = {r.label: r for r in train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"{f}_mean") for f in FEATURES],
        *[F.var_pop(f).alias(f"{f}_var") for f in FEATURES]).collect()}
    whole, skim = moments.get(1.0), moments.get(0.0)
    if whole is None or skim is None:
        raise ValueError("training rows need both whole and skim readings")
    prior = whole.n / (whole.n + skim.n)
    farm_rate = (train.groupBy("farm").agg(F.sum("label").alias("_w"), F.count(F.lit(1)).alias("_n"))
                 .select(F.col("farm").alias("_farm"),
                         ((F.col("_w") + F.lit(prior * _PRIOR_WEIGHT)) / (F.col("_n") + F.lit(_PRIOR_WEIGHT)))
                         .alias("_rate")))
    rate = F.coalesce(F.col("_rate"), F.lit(prior))
    logit = F.log(rate) - F.log(1 - rate)
    for f in FEATURES:
        evidence = (_log_density(F.col(f), getattr(whole, f"{f}_mean"), max(getattr(whole, f"{f}_var") or 0, _MIN_VAR))
                    - _log_density(F.col(f), getattr(skim, f"{f}_mean"), max(getattr(skim, f"{f}_var") or 0, _MIN_VAR)))
        logit = logit + F.coalesce(evidence, F.lit(0.0))  # a missing feature adds no evidence
    scored = (feats.join(farm_rate, feats["farm"].eqNullSafe(farm_rate["_farm"]), "left")
              .select("file_name", "file_row_number", "label", (1 / (1 + F.exp(-logit))).alias("p_whole")))
    scores = scored.select("file_name", "file_row_number", "p_whole",
                           (F.col("p_whole") >= F.lit(0.5)).alias("predicted_whole"))
    accuracy = (scored.where(F.col("label").isNotNull() & holdout)
                .agg(F.avg(((F.col("p_whole") >= 0.5).cast("double") == F.col("label")).cast("double"))
                     .alias("heldout_accuracy"), F.count(F.lit(1)).alias("heldout_rows")))
    return scores, accuracy
