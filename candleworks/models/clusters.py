"""Symbol clustering by price level, activity and daily range, so that limits can be set per cluster."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from candleworks.functions.logic import all_of, filled
from candleworks.functions.numbers import is_positive
from candleworks.models.features import assemble_features
from candleworks.runtime import checkpoint_to_shared_folder, run_concurrently
from candleworks.schemas import SYMBOL

_FEATURE_EXPRESSIONS = {
    "price_level": "ln(close_price)",
    "activity": "ln(trading_volume)",
    "daily_range": "ln(highest_price / lowest_price)",
}
# A standard deviation below this is only rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def compute_symbol_features(bars: DataFrame, min_rows: int = 20) -> DataFrame:
    """Compute the mean log close, log volume and log range of each symbol with at least `min_rows` valid bars."""
    measures = ("trading_volume", "close_price", "highest_price", "lowest_price")
    is_valid = all_of(is_positive(col(name)) for name in measures) & F.expr(
        "highest_price >= lowest_price"
    )
    return (
        bars.filter(filled(SYMBOL) & is_valid)
        .groupBy(SYMBOL)
        .agg(
            count("*").alias("n_rows"),
            *(
                F.expr(f"avg({expr}) AS {name}")
                for name, expr in _FEATURE_EXPRESSIONS.items()
            ),
        )
        .filter(col("n_rows") >= min_rows)
        .drop("n_rows")
    )


def cluster_symbols(bars: DataFrame, n_clusters: int = 4, n_init: int = 4) -> DataFrame:
    """Add `cluster_no` to `compute_symbol_features`, from the best of `n_init` k-means fits on standardised values."""
    features = checkpoint_to_shared_folder(compute_symbol_features(bars))
    n_symbols, *moments = features.agg(
        count("*"),
        *(array(avg(name), stddev_pop(name)) for name in _FEATURE_EXPRESSIONS),
    ).first()
    if n_symbols < 2:
        return features.withColumn("cluster_no", lit(0))
    scaled_features = {
        name: (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, moments)
    }
    vectors = assemble_features(features, scaled_features)
    estimators = (
        KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster_no")
        for seed in range(n_init)
    )
    models = run_concurrently(
        bars.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(
        SYMBOL, *_FEATURE_EXPRESSIONS, "cluster_no"
    )
