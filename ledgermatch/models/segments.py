"""Segment customers by payment behaviour, so that collections can be tailored to each segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
)

from ledgermatch.operators.reconcile import trim_currencies
from ledgermatch.schemas import Ledger
from ledgermatch.sources.scratch import materialize

SHARE_COLUMNS = ("unpaid_share", "mismatch_share", "late_share")

Point = tuple[float, ...]


def compute_payment_features(ledger: Ledger) -> DataFrame:
    """Compute the shares of each customer's invoices that were unpaid, mismatched and paid late.

    Min and max aggregates per invoice are enough to detect any mismatched or late payment.
    """
    invoices, payments = trim_currencies(ledger)
    money = struct("amount", "currency")
    payment_bounds = payments.groupBy("invoice_id").agg(
        F.min(money).alias("least"),
        F.max(money).alias("most"),
        F.max("payment_date").alias("last"),
    )
    flags = (
        isnull("last"),
        (col("least") != money) | (col("most") != money),
        col("last") > col("due_date"),
    )
    shares = (
        (count_if(flag) / count("*")).alias(name)
        for name, flag in zip(SHARE_COLUMNS, flags)
    )
    return (
        invoices.join(payment_bounds, "invoice_id", "left")
        .groupBy("customer_id")
        .agg(*shares)
    )


def segment_customers(ledger: Ledger, num_segments: int = 4) -> DataFrame:
    """Return each customer's features and k-means ``segment``; 0 has the most reliable payers."""
    features = materialize(compute_payment_features(ledger))
    points = materialize(features.groupBy(*SHARE_COLUMNS).count())
    centres = sorted(
        _fit_centres(points, num_segments), key=lambda centre: (sum(centre), centre)
    )
    return features.withColumn("segment", _nearest_centre(centres)["segment"])


def _fit_centres(points: DataFrame, num_segments: int) -> list[Point]:
    sample = [
        tuple(point) for point in points.select(*SHARE_COLUMNS).take(num_segments + 1)
    ]
    if len(sample) <= num_segments:
        return sample or [(0.0,) * len(SHARE_COLUMNS)]

    kmeans = KMeans(k=num_segments, weightCol="count", seed=0, maxIter=100, tol=1e-5)
    model = kmeans.fit(
        points.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
    centres = [tuple(centre.tolist()) for centre, size in clusters if size]
    # K-means can leave empty clusters. Reseed each with the point farthest from its nearest centre.
    while len(centres) < num_segments:
        farthest = points.orderBy(
            _nearest_centre(centres)["distance"].desc(), *SHARE_COLUMNS
        ).first()
        centres.append(tuple(farthest[name] for name in SHARE_COLUMNS))
    return centres


def _nearest_centre(centres: list[Point]) -> Column:
    """Return the squared ``distance`` to the nearest centre, and its index as ``segment``."""

    def build_distance_struct(segment: int, centre: Point) -> Column:
        distance = sum(
            (col(name) - coord) ** 2 for name, coord in zip(SHARE_COLUMNS, centre)
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return array_min(
        array(
            *(
                build_distance_struct(*indexed_centre)
                for indexed_centre in enumerate(centres)
            )
        )
    )
