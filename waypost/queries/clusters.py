"""Queries for place-type profiles, clustering and district similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.operators import clustering, peers
from waypost.operators.profiles import Profiles, build_type_profiles
from waypost.plans.outputs import Outputs
from waypost.plans.report import write_district_profile
from waypost.sources.tables import read_table, read_tables


def district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places by district and type, including zero counts, and write the wide-format table."""
    return write_district_profile(
        read_table(spark, data_dir, "places"), Outputs.fresh(spark, "profile")
    ).long()


DISTRICT_PROFILE_SQL = """
SELECT d.district, t.place_type, count(p.place_id) AS n_places
FROM (SELECT DISTINCT district FROM places) d
JOIN (SELECT DISTINCT place_type FROM places) t ON true
LEFT JOIN places p ON p.district = d.district AND p.place_type IS NOT DISTINCT FROM t.place_type
GROUP BY 1, 2
"""


def profile_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise district profiles to z-scores so that each type has equal weight in clustering."""
    return _load_district_profiles(spark, data_dir).long(with_z_scores=True)


PROFILE_STANDARDIZED_SQL = f"""
SELECT *,
       coalesce((n_places - avg(n_places) OVER by_type) / nullif(stddev_samp(n_places) OVER by_type, 0), 0) AS z_score
FROM ({DISTRICT_PROFILE_SQL}) WINDOW by_type AS (PARTITION BY place_type)
"""


def cluster_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts into four clusters, each labelled by its dominant place type."""
    clustered = clustering.cluster_districts(_load_district_profiles(spark, data_dir))
    return clustered.select(
        "district", "total", "cluster_id", "cluster_label", "training_cost"
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, size and largest district of each district cluster."""
    return clustering.summarise_clusters(
        clustering.cluster_districts(_load_district_profiles(spark, data_dir))
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts for k from 2 to 8 and report each training cost, to help choose k."""
    sweep_results = clustering.sweep_cluster_counts(
        _load_district_profiles(spark, data_dir)
    )
    return sweep_results.select("k", "district", "cluster_id", "training_cost")


def cluster_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by type distribution, with fixed initialisation for reproducibility."""
    clustered = clustering.cluster_cities(read_table(spark, data_dir, "places"))
    return clustered.select("district", "city", "total", "cluster_id")


def cluster_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users into four clusters by the distribution of place types they rate."""
    clustered = clustering.cluster_travellers(
        *read_tables(spark, data_dir, "ratings", "places")
    )
    return clustered.selectExpr(
        "user_id", "total AS n_ratings", "cluster_id", "cluster_label"
    )


def similar_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's three nearest neighbours by standardised profile."""
    return peers.find_similar_districts(_load_district_profiles(spark, data_dir))


SIMILAR_DISTRICTS_SQL = f"""
WITH z AS ({PROFILE_STANDARDIZED_SQL}), distances AS (
    SELECT a.district, b.district AS peer_district, sqrt(sum((a.z_score - b.z_score) ** 2)) AS distance
    FROM z a JOIN z b ON a.place_type IS NOT DISTINCT FROM b.place_type AND a.district <> b.district
    GROUP BY 1, 2
)
SELECT district, row_number() OVER (PARTITION BY district ORDER BY round(distance, 6), peer_district)::INT AS rank,
       peer_district, distance
FROM distances QUALIFY rank <= 3
"""


def _load_district_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    return build_type_profiles(read_table(spark, data_dir, "places"), ["district"])
