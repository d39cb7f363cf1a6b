"""Least squares of a panel measure on numeric columns plus the entity as a category.

Two fitters give the same predictions:

- ``fit_mllib``: the MLlib pipeline (imputer, scaler, entity index, one-hot encoding,
  assembly, ``LinearRegression`` with the normal-equation solver). The design has one
  column per entity, so it suits at most about 4,000 entities.
- ``fit_absorbed``, the default: the same model with the entity effects absorbed (Frisch-Waugh-Lovell):
  centre the label and the features within each entity, solve the small p x p normal
  equations from one aggregate, and predict ``entity mean + beta . (x - entity means)``.
  Its work is a grouped aggregate and a join, so it scales with any number of entities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.models.features import _as_double, fit_features


@dataclass
class PanelFit:
    features: list[str]
    score: callable
    method: str


def fit_mllib(train: DataFrame, label: str, columns: Sequence[str], entity: str = "Entity") -> PanelFit:
    feats = fit_features(train, columns, entity)
    prepared = feats.transform(train)
    parts = ["scaled_features"] if feats.used else []
    stages = []
    if feats.categories > 1:
        # One column per entity but the last; a single entity is covered by the intercept.
        stages.append(OneHotEncoder(inputCol="Entity_Index", outputCol="entity_ohe", dropLast=True))
        parts.append("entity_ohe")
    stages.append(VectorAssembler(inputCols=parts, outputCol="final_features"))
    encode = Pipeline(stages=stages).fit(prepared)
    lr = LinearRegression(featuresCol="final_features", labelCol=label, predictionCol="predicted_value",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal")
    model = lr.fit(encode.transform(prepared))

    def score(df: DataFrame) -> DataFrame:
        return model.transform(encode.transform(feats.transform(df)))

    return PanelFit(feats.used, score, "mllib")


def fit_absorbed(train: DataFrame, label: str, columns: Sequence[str], entity: str = "Entity") -> PanelFit:
    known = _as_double(train, columns).agg(*[F.avg(f"_v_{c}").alias(c) for c in columns]).first().asDict()
    surrogates = {c: mean for c, mean in known.items() if mean is not None}
    used = list(surrogates)

    def filled(df: DataFrame) -> DataFrame:
        base = _as_double(df, used)
        return base.select("*", *[F.coalesce(F.col(f"_v_{c}"), F.lit(surrogates[c])).alias(f"_f_{c}") for c in used])

    tr = filled(train)
    means = tr.groupBy(entity).agg(F.avg(label).alias("_my"), *[F.avg(f"_f_{c}").alias(f"_m_{c}") for c in used])
    centred = tr.join(means, entity).select(
        (F.col(label) - F.col("_my")).alias("_y"), *[(F.col(f"_f_{c}") - F.col(f"_m_{c}")).alias(f"_x_{c}") for c in used])
    beta = np.zeros(len(used))
    if used:
        sums = [F.sum(F.col(f"_x_{a}") * F.col(f"_x_{b}")).alias(f"xx_{i}_{j}")
                for i, a in enumerate(used) for j, b in enumerate(used) if j >= i]
        sums += [F.sum(F.col(f"_x_{a}") * F.col("_y")).alias(f"xy_{i}") for i, a in enumerate(used)]
        s = centred.agg(*sums).collect()[0]
        p = len(used)
        xx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xx[i, j] = xx[j, i] = s[f"xx_{i}_{j}"] or 0.0
        xy = np.array([s[f"xy_{i}"] or 0.0 for i in range(p)])
        size = np.sqrt(np.where(np.diag(xx) > 0, np.diag(xx), 1.0))  # columns differ by orders of magnitude
        beta = np.linalg.lstsq(xx / np.outer(size, size), xy / size, rcond=None)[0] / size

    def score(df: DataFrame) -> DataFrame:
        scored = filled(df).join(means, entity, "left")
        pred = F.col("_my")
        for b, c in zip(beta, used):
            pred = pred + F.lit(float(b)) * (F.col(f"_f_{c}") - F.col(f"_m_{c}"))
        drop = ["_my"] + [f"_m_{c}" for c in used] + [f"_f_{c}" for c in used] + [f"_v_{c}" for c in used]
        return scored.withColumn("predicted_value", pred).drop(*drop)

    return PanelFit(used, score, "absorbed")


def fit_panel(train: DataFrame, label: str, columns: Sequence[str], entity: str = "Entity",
              method: str = "absorbed") -> PanelFit:
    """Fit on ``train`` with absorbed entity effects, or with MLlib where ``method`` is ``mllib``."""
    return (fit_mllib if method == "mllib" else fit_absorbed)(train, label, columns, entity)
