"""K-means clustering of respondents by general, physical and mental health."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, monotonically_increasing_id, sqrt

from tallyfield.functions.answers import is_valid, valid
from tallyfield.functions.moments import comoment
from tallyfield.operators.sizing import broadcast_if_small
from tallyfield.schema import HEALTH
from tallyfield.session import run_concurrently
from tallyfield.shared import cached, checkpoint


def _standardise_features(points_df: DataFrame) -> DataFrame:
    """Add a ``features`` vector with each answer's z-score, weighted by row count. Constant columns score 0."""
    row_count = F.sum("count")

    def compute_mean_and_stddev(question: str) -> Column:
        total, sum_squares = (
            F.sum(col("count") * valid(question) ** power) for power in (1, 2)
        )
        return array(
            total / row_count,
            sqrt(comoment(row_count, total, total, sum_squares)) / row_count,
        )

    stats = points_df.agg(*map(compute_mean_and_stddev, HEALTH.answers)).first()
    z_scores = {
        f"{question}_score": (valid(question) - mean) / (stddev or 1.0)
        for question, (mean, stddev) in zip(HEALTH.answers, stats)
    }
    return VectorAssembler(inputCols=list(z_scores), outputCol="features").transform(
        points_df.withColumns(z_scores)
    )


def segment_health(
    health_df: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign a k-means ``segment`` to each row with three valid answers, using the lowest-cost of several runs.

    There are at most 5 x 31 x 31 answer combinations, so k-means runs on those points, weighted by row count. The
    points are sorted in a single partition because seeded initialisation depends on row order.
    """
    answer_cols = list(HEALTH.answers)
    valid_df = health_df.filter(
        is_valid("genhlth") & is_valid("physhlth") & is_valid("menthlth")
    )
    points_df = checkpoint(
        valid_df.groupBy(*answer_cols)
        .count()
        .repartition(1)
        .sortWithinPartitions(*answer_cols)
    )
    if points_df.count() <= num_clusters:
        labelled_df = points_df.withColumn("segment", monotonically_increasing_id())
    else:
        estimators = [
            KMeans(
                k=num_clusters,
                seed=seed,
                weightCol="count",
                predictionCol="segment",
                maxIter=200,
                tol=0.0,
            )
            for seed in range(num_runs)
        ]
        with cached(_standardise_features(points_df)) as features_df:
            models = run_concurrently(
                health_df.sparkSession,
                lambda estimator: estimator.fit(features_df),
                estimators,
            )
        labelled_df = min(
            models.values(), key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    lookup_df = labelled_df.select(*answer_cols, col("segment").cast("long"))
    return valid_df.join(broadcast_if_small(lookup_df), answer_cols).select(
        *health_df.columns, "segment"
    )
