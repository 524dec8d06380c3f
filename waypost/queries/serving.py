"""Queries that serve an external ranker's scores as recommendation lists and cards, and evaluate the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.operators import reasons, serving
from waypost.plans import merge, release
from waypost.plans.outputs import Outputs
from waypost.plans.recommend import publish_candidates
from waypost.queries import sql_parts as sql
from waypost.queries.loading import UPSERT_PLACES_SQL
from waypost.sources.tables import read_table, read_tables
from waypost.workspace import run_concurrently


def publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's top ten candidates with place details as one JSON record, and read them back."""
    outputs = Outputs.fresh(spark, "published-lists")
    publish_candidates(
        *read_tables(spark, data_dir, "candidate_scores", "places"), outputs
    )
    return outputs.recommendations.entries()


PUBLISH_RECOMMENDATIONS_SQL = f"""
SELECT user_id, rank, place_id, place_name, place_type, city, district, tags, pred_rating
FROM {sql.RECOMMENDATION_ENTRIES} LEFT JOIN places USING (place_id)
"""


def republish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard before and after merging registry updates, then count the records at its fixed paths."""
    outputs = Outputs.fresh(spark, "dashboard")
    places, updates, candidates = read_tables(
        spark, data_dir, "places", "place_updates", "candidate_scores"
    )
    outputs.places.replace(places)
    run_concurrently(
        spark,
        lambda: release.publish_release(places, candidates, outputs),
        lambda: merge.merge_place_updates(updates, outputs),
    )
    release.publish_release(outputs.places.read(), candidates, outputs)
    return release.count_released_records(outputs)


REPUBLISH_DASHBOARD_SQL = f"""
WITH merged AS (SELECT place_id, district, [place_type] AS kind FROM ({UPSERT_PLACES_SQL})), cells AS (
    SELECT district, kind, count(DISTINCT place_id) AS n_places, count(rank) AS n_entries
    FROM merged LEFT JOIN {sql.RECOMMENDATION_ENTRIES} USING (place_id) GROUP BY district, kind
)
SELECT district, kind[1] AS place_type, coalesce(n_places, 0) AS n_places, coalesce(n_entries, 0) AS n_entries
FROM (SELECT * FROM (SELECT DISTINCT district FROM cells), (SELECT DISTINCT kind FROM cells))
LEFT JOIN cells USING (district, kind)
"""


def lookup_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored recommendations for every traveller, setting ``found`` to false if there are none."""
    store = Outputs.fresh(spark, "lookup-lists").recommendations
    store.publish(_load_top_candidates(spark, data_dir))
    return store.answer(read_table(spark, data_dir, "travellers"))


LOOKUP_RECOMMENDATIONS_SQL = f"""
SELECT user_id, count(rank) > 0 AS found, count(rank)::INT AS n_entries,
       string_agg(place_id::VARCHAR, ',' ORDER BY rank) AS place_ids, max(pred_rating) AS top_score
FROM travellers LEFT JOIN {sql.RECOMMENDATION_ENTRIES} USING (user_id) GROUP BY user_id
"""


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who have recommendations, in numeric order, for the user picker."""
    return serving.number_users(
        serving.filter_valid_candidates(read_table(spark, data_dir, "candidate_scores"))
    )


LIST_USERS_SQL = f"SELECT user_id, row_number() OVER (ORDER BY user_id) AS position FROM {sql.RECOMMENDATION_ENTRIES} WHERE rank = 1"


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a display card for each recommendation: title, location, formatted score and up to four tags."""
    return serving.build_cards(
        serving.with_details(
            _load_top_candidates(spark, data_dir), read_table(spark, data_dir, "places")
        )
    )


RECOMMENDATION_CARDS_SQL = f"""
SELECT user_id, rank, place_id, coalesce(nullif(place_name, ''), 'Unknown Place') AS title,
       coalesce(nullif(city, ''), 'Unknown') AS city, district, place_type,
       printf('%.2f', round(pred_rating, 2)) AS score_text,
       coalesce(array_to_string(list_filter(string_split(tags, ' '), lambda tag: tag <> '')[:4], ' '), '') AS card_tags
FROM {sql.RECOMMENDATION_ENTRIES} LEFT JOIN places USING (place_id)
"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each recommendation with the most similar place the user liked, measured by rater overlap."""
    return reasons.explain_entries(
        _load_top_candidates(spark, data_dir),
        *read_tables(spark, data_dir, "ratings", "places"),
    )


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH likes AS (
    SELECT DISTINCT user_id, place_id AS other_place_id, place_name
    FROM {sql.VALID_RATINGS} JOIN places USING (place_id) WHERE rating >= 4
), reasons AS (
    SELECT user_id, rank, other_place_id AS reason_place_id, place_name AS reason_name, n_shared, similarity
    FROM {sql.RECOMMENDATION_ENTRIES} JOIN likes USING (user_id) JOIN {sql.RATER_OVERLAPS} USING (place_id, other_place_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY round(similarity, 9) DESC, other_place_id) = 1
)
SELECT user_id, rank, place_id, reason_place_id, reason_name, n_shared, similarity
FROM {sql.RECOMMENDATION_ENTRIES} LEFT JOIN reasons USING (user_id, rank)
"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten places per traveller, falling back to popular places in their home district, then overall."""
    travellers, ratings, places = read_tables(
        spark, data_dir, "travellers", "ratings", "places"
    )
    return serving.fill_with_popular(
        travellers, _load_top_candidates(spark, data_dir), ratings, places
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH popular AS (
    SELECT place_id, district, row_number() OVER (ORDER BY count(rating) DESC, place_id) AS turn
    FROM places LEFT JOIN {sql.VALID_RATINGS} USING (place_id) GROUP BY place_id, district
), offers AS (
    SELECT user_id, place_id, 1 AS tier, rank AS turn
    FROM {sql.RECOMMENDATION_ENTRIES} JOIN travellers USING (user_id) JOIN places USING (place_id)
    UNION ALL SELECT user_id, place_id, 2, turn FROM travellers JOIN popular ON district = home_district
    UNION ALL SELECT user_id, place_id, 3, turn FROM travellers JOIN popular ON turn <= 20
), first_offers AS (
    SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY user_id, place_id ORDER BY tier) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY tier, turn)::INT AS rank, place_id,
       ['personal', 'home', 'overall'][tier] AS source
FROM first_offers QUALIFY rank <= 10
"""


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG at 10 per user, treating places they rated highly as relevant."""
    return serving.compute_ranking_metrics(
        _load_top_candidates(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


RECOMMENDATION_HIT_RATES_SQL = f"""
WITH likes AS (SELECT DISTINCT user_id, place_id, 1 AS hit FROM {sql.VALID_RATINGS} WHERE rating >= 4)
SELECT user_id, n_liked, count(hit) AS n_hits, n_hits / 10 AS precision_at_10, n_hits / n_liked AS recall_at_10,
       coalesce(sum(hit / log2(rank + 1)), 0)
       / list_sum(list_transform(range(least(n_liked, 10)), lambda i: 1 / log2(i + 2))) AS ndcg_at_10
FROM {sql.RECOMMENDATION_ENTRIES}
JOIN (SELECT user_id, count(*) AS n_liked FROM likes GROUP BY 1) USING (user_id)
LEFT JOIN likes USING (user_id, place_id)
GROUP BY user_id, n_liked
"""


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalogue coverage and recommendation concentration by district and place type."""
    return serving.compute_coverage(
        _load_top_candidates(spark, data_dir), read_table(spark, data_dir, "places")
    )


RECOMMENDATION_COVERAGE_SQL = f"""
SELECT district, place_type, count(*) AS n_places, count(*) FILTER (n > 0) AS n_recommended,
       n_recommended / n_places AS coverage, sum(n)::BIGINT AS n_entries, max(n) AS max_entries
FROM (
    SELECT place_id, district, place_type, count(rank) AS n
    FROM places LEFT JOIN {sql.RECOMMENDATION_ENTRIES} USING (place_id) GROUP BY 1, 2, 3
) GROUP BY district, place_type
"""


def _load_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.select_top_candidates(
        read_table(spark, data_dir, "candidate_scores")
    )
