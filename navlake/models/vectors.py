"""Normalized growth vectors for each series' last year, and their principal factors."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, datediff

from navlake.domain import SERIES_KEY, YEAR_DAYS
from navlake.operators.matrices import compute_principal_axes, to_bytes, to_matrix
from navlake.operators.series import growth_points, pack_series
from navlake.operators.watermarks import prune_old_history
from navlake.sources.folders import materialize


def build_growth_vectors(
    points: DataFrame, lookback_days: int = YEAR_DAYS, min_days: int = 120
) -> DataFrame:
    """Build a `vector` of daily growth per series over `lookback_days`, filling gaps with 0.

    Vectors have zero mean and unit norm, so a dot product is a Pearson correlation. `shape` is a
    hash shared by series with identical growth. Constant series and those with too few observations
    are excluded. The result is materialized because every search reads it more than once.
    """

    def to_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            dense = np.zeros((len(batch), lookback_days))
            for row, ages, values in zip(dense, batch["age"], batch["growth"]):
                row[ages] = values
            has_variance = dense.min(axis=1) < dense.max(axis=1)
            centred = dense[has_variance] - dense[has_variance].mean(
                axis=1, keepdims=True
            )
            unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
            if has_variance.any():
                yield batch.loc[has_variance, SERIES_KEY].assign(
                    shape=[
                        hashlib.blake2s(row).hexdigest() for row in dense[has_variance]
                    ],
                    vector=list(map(to_bytes, unit_vectors)),
                )

    age = datediff(points.agg(F.max("nav_date")).scalar(), "nav_date")
    is_recent = f"age < {lookback_days}"
    recent = growth_points(
        prune_old_history(points.withColumn("age", age), is_recent)
    ).where(is_recent)
    packed = pack_series(recent, ["age", "growth"]).where(f"n_days >= {min_days}")
    return materialize(
        packed.mapInPandas(
            to_vectors, "category string, fund string, shape string, vector binary"
        )
    )


def compute_factor_loadings(vectors: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute each vector's loadings on the top principal factors and its explained variance ratio."""
    axes = compute_principal_axes(vectors, n_factors)

    @arrow_udf("array<double>")
    def project(vector: pa.Array) -> pa.Array:
        return pa.array(list(to_matrix(vector) @ axes))

    return vectors.select(*SERIES_KEY, project("vector").alias("loadings")).selectExpr(
        *SERIES_KEY,
        *(f"loadings[{i}] AS loading_{i + 1}" for i in range(n_factors)),
        "least(aggregate(loadings, 0D, (total, one) -> total + one * one), 1D) AS explained",
    )
