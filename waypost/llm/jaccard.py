"""Near-duplicate detection by Jaccard similarity of word shingles. The similarity join is in ``token_groups``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.columns import row_key, unique_column_name, sanitised_text
from waypost.llm.shipping import ship_library
from waypost.llm.token_groups import TokenGroupJoin
from waypost.operators.joins import broadcast_if_few_rows, join_skew_aware
from waypost.operators.ranking import top_per_group
from waypost.scratch import Scratch
from waypost.workspace import pin, checkpoint_with_metrics


def find_near_duplicate_components(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, count_links: bool = False
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component), ``row_key`` and ``kept`` (whether the document is its component's representative). ``count_links``
    adds ``n_links``, the number of directly linked rows, at the cost of comparing near duplicates pairwise.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width``
    words has one shingle; a null or blank text has no shingles and no links. The threshold is inclusive.
    Duplicate rows get the same result. A row with a null id is linked normally, but its id is never
    chosen as the component id. Other columns are not read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ship_library(docs.sparkSession)
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), sanitised_text().alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        similarity_join = TokenGroupJoin(
            scratch, Fraction(threshold).limit_denominator(10_000), width
        )
        doc_sets = scratch.keep(
            similarity_join.sets_of(texts).select("doc_id", "row_key", "set_id", "size")
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "row_key"
        )
        distinct_sets = doc_sets.filter("size > 0").groupBy("set_id", "size")
        distinct_sets = scratch.keep(
            distinct_sets.agg(
                F.min(sort_key).alias("first"), F.count("*").alias("n_copies")
            )
        )

        grouping = similarity_join.group(texts, distinct_sets)
        linked = distinct_sets.join(
            similarity_join.components(grouping), "set_id", "left"
        )
        if count_links:
            linked = linked.join(
                similarity_join.link_counts(grouping), "set_id", "left"
            )
        resolved, n_resolved = _with_representatives(
            linked.filter("n_copies > 1 OR component IS NOT NULL"), scratch
        )
        return pin(
            join_skew_aware(
                doc_sets,
                resolved,
                "set_id",
                "left",
                source=doc_sets,
                n_table=n_resolved,
            ).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(head_id, doc_id) AS component_id",
                *["coalesce(n_links, 0) + coalesce(n_copies, 1) - 1 AS n_links"]
                * count_links,
                "coalesce(head_key = row_key, true) AS kept",
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. If that row is duplicated, keep one copy."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    key_counts = (
        find_near_duplicate_components(docs, threshold, width)
        .filter("kept")
        .groupBy("row_key")
        .count()
    )
    key_counts, metrics = checkpoint_with_metrics(
        key_counts,
        single=F.count_if(F.col("count") == 1),
        repeated=F.count_if(F.col("count") > 1),
    )

    def filter_docs_by_key(selected_keys: DataFrame, n_keys: int) -> DataFrame:
        keys = broadcast_if_few_rows(
            selected_keys.select(F.col("row_key").alias(key_col)), n_keys
        )
        return docs.withColumn(key_col, row_key()).join(keys, key_col, "left_semi")

    deduplicated = filter_docs_by_key(key_counts.filter("count = 1"), metrics["single"])
    if metrics["repeated"]:
        duplicates = filter_docs_by_key(
            key_counts.filter("count > 1"), metrics["repeated"]
        )
        duplicates = duplicates.withColumn(rank_col, F.hash(F.to_json(F.struct("*"))))
        deduplicated = deduplicated.union(
            top_per_group(duplicates, [key_col], [rank_col], 1, rank_col).drop(rank_col)
        )
    return deduplicated.drop(key_col)


def _with_representatives(linked: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Add the ``head_id`` and ``head_key`` of each set's component representative, and return the set count too."""
    linked, n_linked = scratch.keep_counted(
        linked.withColumn("component", F.coalesce("component", "set_id"))
    )
    reps = linked.groupBy("component").agg(F.min("first").alias("head"))
    reps, n_reps = scratch.keep_counted(
        reps.selectExpr("component", "head.doc_id head_id", "head.row_key head_key")
    )
    return (
        join_skew_aware(
            linked.drop("size", "first"),
            reps,
            "component",
            source=linked,
            n_table=n_reps,
        ),
        n_linked,
    )
