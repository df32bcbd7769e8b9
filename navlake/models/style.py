"""Style analysis: each fund's returns as a weighted combination of category returns."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, pandas_udf

from navlake.domain import CATEGORIES, SERIES_KEY
from navlake.operators.series import growth_points


def fit_style_weights(points: DataFrame, min_days: int = 120) -> DataFrame:
    """Fit the non-negative category weights, summing to one, that best track each series.

    This is returns-based style analysis (Sharpe, 1992). Spark aggregates each series to the 21
    second moments of its excess returns over the six categories; the weights are then solved exactly.
    """
    daily_growth = growth_points(points)
    mean_exprs = (
        f"coalesce(avg(IF(category = '{c}', growth, NULL)), 0D)" for c in CATEGORIES
    )
    # Small enough to broadcast: one row per calendar day.
    market = daily_growth.groupBy("nav_date").agg(
        expr(f"array({', '.join(mean_exprs)}) AS moves")
    )
    upper = np.triu_indices(len(CATEGORIES))
    product_exprs = (
        f"avg((growth - moves[{i}]) * (growth - moves[{j}]))" for i, j in zip(*upper)
    )

    @pandas_udf("misfit double, weights array<double>")
    def fit_batch(mean_products: pd.Series) -> pd.DataFrame:
        gram = np.zeros((len(mean_products), len(CATEGORIES), len(CATEGORIES)))
        gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = np.stack(
            mean_products
        )
        weights, mse = _solve_simplex_weights(gram)
        return pd.DataFrame({"misfit": np.sqrt(mse), "weights": list(weights)})

    return (
        daily_growth.join(broadcast(market), "nav_date")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_days"),
            expr(f"array({', '.join(product_exprs)}) AS products"),
        )
        .where(f"n_days >= {min_days}")
        .withColumn("fit", fit_batch("products"))
        .selectExpr(
            *SERIES_KEY,
            "n_days",
            "fit.misfit",
            *(
                f"fit.weights[{i}] AS w_{category}"
                for i, category in enumerate(CATEGORIES)
            ),
        )
    )


def _solve_simplex_weights(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimise `w' G w` over the simplex for a batch of Gram matrices by enumerating its faces."""
    n_series, n_weights = gram.shape[:2]
    # A small ridge term keeps the system non-singular when two categories are collinear.
    scale = np.trace(gram, axis1=1, axis2=2)[:, None, None]
    regularized = gram / np.where(scale > 0, scale, 1) + 1e-14 * np.eye(n_weights)
    best_weights = np.zeros((n_series, n_weights))
    best_mse = np.full(n_series, np.inf)
    for face_size in range(1, n_weights + 1):
        for face in map(list, combinations(range(n_weights), face_size)):
            raw_weights = np.linalg.solve(
                regularized[:, face][:, :, face], np.ones(face_size)
            )
            weights = np.zeros_like(best_weights)
            # Absolute values make an infeasible solution feasible, so it cannot beat the optimum.
            weights[:, face] = np.abs(raw_weights) / np.abs(raw_weights).sum(
                axis=1, keepdims=True
            )
            mse = np.einsum("si,sij,sj->s", weights, gram, weights).clip(min=0)
            improved = mse < best_mse
            best_weights[improved], best_mse[improved] = (
                weights[improved],
                mse[improved],
            )
    return best_weights, best_mse
