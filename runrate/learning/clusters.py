"""K-means clustering of customers by ARR, tenure and number of product lines."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    log,
    stddev_pop,
    when,
)

from runrate.functions.dates import is_active_on
from runrate.functions.money import to_precise_amount
from runrate.models.staging import filter_paid
from runrate.operators.actions import run_concurrently
from runrate.schemas import ACCOUNT_KEY
from runrate.sources.scratch import materialize

FEATURE_COLUMNS = ["log_arr", "product_lines", "tenure_days"]

# K-means can converge with an empty or single-outlier cluster, so keep the best of several runs.
NUM_INITIALIZATIONS = 3


def build_customer_features(staged: DataFrame, as_of: date) -> DataFrame:
    """Compute log ARR, product line count and tenure for each account paying on ``as_of``."""
    is_active = is_active_on(as_of)
    arr = to_precise_amount(when(is_active, col("arr_usd"))).sum()
    product_lines = count_distinct(when(is_active, col("product_line")))
    return (
        filter_paid(staged)
        .filter(col("start_date") <= as_of)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            log(arr).alias("log_arr"),
            product_lines.cast("int").alias("product_lines"),
            datediff(lit(as_of), F.min("start_date")).alias("tenure_days"),
        )
        .filter("log_arr IS NOT NULL")
    )


def cluster_customers(
    staged: DataFrame, as_of: date, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each paying account a ``cluster_no`` using k-means on its standardised features.

    The model is fitted to distinct points, weighted by customer count. If there are fewer points
    than ``n_clusters``, each gets its own cluster.
    """
    customers = materialize(build_customer_features(staged, as_of))
    features = array_to_vector(array(*_standardise_features(customers)))
    points = materialize(customers.groupBy(*FEATURE_COLUMNS).count()).withColumn(
        "features", features
    )
    if points.count() < 2:
        # Spark's k-means can't be fitted to a single point.
        return customers.withColumn("cluster_no", lit(0))

    def model_selection_key(model: KMeansModel) -> tuple[int, float]:
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return n_clusters - n_nonempty, model.summary.trainingCost

    kmeans = KMeans(k=n_clusters, initSteps=3, maxIter=30, tol=0.0, weightCol="count")
    fit_tasks = (
        partial(kmeans.fit, points, {kmeans.seed: seed + offset})
        for offset in range(NUM_INITIALIZATIONS)
    )
    best_model = min(
        run_concurrently(staged.sparkSession, *fit_tasks), key=model_selection_key
    )
    predictions = best_model.transform(customers.withColumn("features", features))
    return predictions.drop("features").withColumnRenamed("prediction", "cluster_no")


def _standardise_features(customers: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = customers.select(
        *(array(avg(c), stddev_pop(c)) for c in FEATURE_COLUMNS)
    ).first()
    return [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    ]
