"""Assign rep tiers by clustering sales volumes rather than by list position."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    lit,
    when,
)

from rxtally.operators.joins import attach_group_stat
from rxtally.operators.sizing import checkpoint
from rxtally.rules.tiers import AVERAGE_TIER, STAR_TIER, WEAK_TIER

INITIAL_CENTROIDS = {"weak": WEAK_TIER, "average": AVERAGE_TIER, "star": STAR_TIER}


def volume_index(sales: DataFrame) -> DataFrame:
    """Compute each rep's ratio of actual to expected units, based on the mean per drug class, region and year."""
    valid_sales = sales.where("units_sold > 0").dropna(
        subset=["rep_name", "drug_class", "region"]
    )
    with_expected = attach_group_stat(
        valid_sales,
        ["drug_class", "region", "year"],
        avg("units_sold").alias("expected"),
    )
    return with_expected.groupBy("rep_name").agg(
        (F.sum("units_sold") / F.sum("expected")).alias("volume_index")
    )


def learn_rep_tiers(
    sales: DataFrame, initial_centroids: Mapping[str, float] = INITIAL_CENTROIDS
) -> DataFrame:
    """Run k-means on the reps' volume indexes until convergence. `initial_centroids` must be in ascending order."""
    reps = checkpoint(volume_index(sales))
    centroids, sizes = dict(initial_centroids), None
    while True:
        tiers = (
            reps.groupBy(_nearest_centroid(centroids).alias("name"))
            .agg(count("*"), avg("volume_index"))
            .collect()
        )
        centroids.update((name, mean) for name, _, mean in tiers)
        # Tiers are intervals of the index, so unchanged cluster sizes imply unchanged assignments.
        previous_sizes = sizes
        sizes = {name: size for name, size, _ in tiers}
        if sizes == previous_sizes:
            break
    centroid = coalesce(
        *(when(col("tier_name") == name, value) for name, value in centroids.items())
    )
    return reps.withColumn("tier_name", _nearest_centroid(centroids)).withColumn(
        "tier_centre", centroid
    )


def _nearest_centroid(centroids: Mapping[str, float]) -> Column:
    """Return the name of the centroid nearest to `volume_index`, breaking ties towards the lower centroid."""
    distances = array(
        *(F.abs(col("volume_index") - centroid) for centroid in centroids.values())
    )
    return element_at(
        lit(list(centroids)),
        array_position(distances, array_min(distances)).cast("int"),
    )
