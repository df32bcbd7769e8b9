"""Peer-group clustering and category classification from price behaviour, using MLlib."""

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from navlake.domain import SERIES_KEY
from navlake.functions.numbers import clip, double_literal
from navlake.operators.series import growth_points
from navlake.session import run_concurrently
from navlake.sources.folders import materialize

_CLUSTER_FEATURES = {
    "mean_growth": "avg(growth)",
    "volatility": "stddev(growth)",
    "loss_share": "avg(int(growth < 0))",
}


def cluster_by_behaviour(
    points: DataFrame, n_clusters: int = 6, min_days: int = 60, seed: int = 0
) -> DataFrame:
    """Assign each series a `cluster_no` by k-means on standardised growth, risk and loss share."""
    feature_exprs = (
        expr(f"{sql} AS {name}") for name, sql in _CLUSTER_FEATURES.items()
    )
    stats_df = materialize(
        growth_points(points)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_days"), *feature_exprs)
        .filter(f"n_days >= {min_days}")
        .drop("n_days")
    )
    moments = stats_df.selectExpr(
        *(
            f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0)) AS {name}"
            for name in _CLUSTER_FEATURES
        )
    ).first()
    standardised = [
        f"({name} - {double_literal(mean)}) / {double_literal(stddev)}"
        for name, (mean, stddev) in moments.asDict().items()
        if stddev
    ]
    if not standardised:
        return stats_df.withColumn("cluster_no", lit(0))
    features_df = stats_df.withColumn(
        "features", array_to_vector(array(*map(expr, standardised)))
    )
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_no"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def predict_categories(
    points: DataFrame, n_folds: int = 5, min_days: int = 60, seed: int = 0
) -> DataFrame:
    """Predict each series' category from its prices alone, with the random forest's confidence.

    Predictions are out-of-fold: each fold is scored by a model trained on the others. To prevent
    leakage, folds are grouped by fund, so a fund in two categories has both series in one fold,
    and no feature is derived from the category.
    """
    examples_df = materialize(
        _build_features(growth_points(points)).filter(f"n_days >= {min_days}")
    )
    # Pin the min and max fund codes to different folds so that two funds always yield two folds.
    min_fund, max_fund = examples_df.agg(F.min("fund"), F.max("fund")).first()
    pinned_fold = when(col("fund") == min_fund, 0).when(col("fund") == max_fund, 1)
    examples_df = examples_df.withColumn(
        "fold", pinned_fold.otherwise(pmod(xxhash64("fund"), n_folds))
    )
    fold_categories = examples_df.select("fold", "category").distinct().collect()
    fold_ids = sorted({row.fold for row in fold_categories})
    if len(fold_ids) < 2:
        return _predict_uniform_prior(examples_df, points)
    examples_df = examples_df.withColumn("features", array_to_vector("traits"))

    def score_fold(fold: int) -> DataFrame:
        train_categories = lit(
            sorted({row.category for row in fold_categories if row.fold != fold})
        )
        train_df = examples_df.filter(f"fold != {fold}").withColumn(
            "label", array_position(train_categories, col("category")) - 1
        )
        model = RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed).fit(train_df)
        return model.transform(examples_df.filter(f"fold = {fold}")).select(
            *SERIES_KEY,
            "n_days",
            get(train_categories, col("prediction").cast("int")).alias("predicted"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(points.sparkSession, score_fold, fold_ids),
    )


def _build_features(growth_df: DataFrame) -> DataFrame:
    """Compute each series' volatility and co-movement with the full and low-volatility markets."""
    clipped_df = growth_df.selectExpr(
        *SERIES_KEY, "nav_date", f"{clip('growth', -0.06, 0.06)} AS growth"
    )
    # One row per calendar day, so safe to broadcast. Small returns come mostly from bond funds.
    market_df = clipped_df.groupBy("nav_date").agg(
        avg("growth").alias("market"),
        expr("coalesce(avg(IF(abs(growth) < 0.002, growth, NULL)), 0D) AS calm_market"),
    )
    feature_exprs = [
        "stddev(growth)",
        "avg(abs(growth))",
        "avg(int(growth < 0))",
        "avg(int(growth = 0))",
        "try_divide(covar_pop(growth, market), var_pop(market))",
        "try_divide(covar_pop(growth, market), stddev_pop(growth) * stddev_pop(market))",
        "try_divide(covar_pop(growth, calm_market), stddev_pop(growth) * stddev_pop(calm_market))",
        "var_pop(growth) - try_divide(pow(covar_pop(growth, market), 2), var_pop(market))",
    ]
    return (
        clipped_df.join(broadcast(market_df), "nav_date")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_days"),
            expr(
                f"array({', '.join(f'coalesce({sql}, 0D)' for sql in feature_exprs)}) AS traits"
            ),
        )
    )


def _predict_uniform_prior(examples_df: DataFrame, points: DataFrame) -> DataFrame:
    """Fall back to a uniform prior over all categories when there is no other fund to train on."""
    default_category, n_categories = points.agg(
        F.min("category"), count_distinct("category")
    ).first()
    return examples_df.select(
        *SERIES_KEY,
        "n_days",
        lit(default_category).cast("string").alias("predicted"),
        lit(1 / max(n_categories, 1)).alias("confidence"),
    )
