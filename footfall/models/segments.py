"""Behavioural segmentation of visitors using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.hits import IS_PAGEVIEW, IS_PURCHASE, deduplicate_hits
from footfall.session import cached, staged
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

_ACTIVITY_AGGREGATES = {
    "active_days": "count(DISTINCT date)",
    "page_views": f"count_if({IS_PAGEVIEW})",
    "cart_adds": "count_if(hit_type = 'add_to_cart')",
    "purchase_hits": f"count_if({IS_PURCHASE})",
}


def aggregate_visitor_activity(hits: DataFrame) -> DataFrame:
    """Count active days, page views, cart adds and purchases per `user_id` across all views."""
    agg_exprs = (F.expr(sql).alias(name) for name, sql in _ACTIVITY_AGGREGATES.items())
    return (
        deduplicate_hits(hits, "user_id", "date", "hit_type")
        .groupBy("user_id")
        .agg(*agg_exprs)
    )


def visitor_segments(
    spark: SparkSession, data_dir: DataDir, segments: int = 5, seed: int = 5
) -> DataFrame:
    """Cluster visitors on log-transformed activity counts; segment 0 is the least active.

    Many visitors have identical counts, so the model is fitted on the distinct feature vectors,
    weighted by visitor count.
    """
    visitors = staged(
        aggregate_visitor_activity(read_hits(spark, data_dir)), "visitor-activity"
    )
    features = array_to_vector(F.array(*map(F.log1p, _ACTIVITY_AGGREGATES)))
    with cached(
        visitors.groupBy(*_ACTIVITY_AGGREGATES).count().withColumn("features", features)
    ) as points:
        num_clusters = min(segments, points.count())
        if num_clusters < 2:
            return visitors.withColumn("segment", F.lit(0))
        # The block solver fails when random initialization finds fewer than k centres.
        kmeans = KMeans(
            k=num_clusters, weightCol="count", seed=seed, tol=0.005, solver="row"
        )
        model = kmeans.fit(points)
    cluster_activity = [center.sum() for center in model.clusterCenters()]
    cluster_order = sorted(
        range(len(cluster_activity)), key=cluster_activity.__getitem__
    )
    segment = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    clustered = model.transform(visitors.withColumn("features", features))
    return clustered.select(*visitors.columns, segment.alias("segment"))
