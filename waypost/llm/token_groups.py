"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", 2021. Two sets are linked
if their similarity meets the threshold. The steps are:

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many unique shingles to meet the threshold with any other set.
3. Cluster similar sets into groups, each connected by verified links.
4. Store each group's union of shingles in the matrix. A set's overlap with the union is an upper bound on
   its overlap with any member, so only groups whose bound meets the threshold need verification.

Members of a group are already connected, so they are never compared pairwise, and the cost of a cluster
of near duplicates is linear in its size. Shingles and sets are identified by 64-bit hashes;
barring hash collisions, no link that would join two components is missed.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.shingles import most_central_index, shingle_set
from waypost.operators.components import connected_components
from waypost.operators.joins import (
    broadcast_if_few_rows,
    join_skew_aware,
    salted_shuffle_join,
)
from waypost.operators.ranking import collect_in_rank_order, top_per_group
from waypost.scratch import Scratch

MEMBERS_PER_PART = 64
# Group leaders are selected from a few candidate sets per bucket, each represented by its lowest shingle hashes.
# None of these limits affects the result.
N_BUCKETS = 16
CANDIDATES_PER_BUCKET = 16
SHINGLES_PER_SAMPLE = 128
# The prefilter samples this multiple of the largest fraction of unique shingles that a linked set can have.
PREFILTER_MARGIN = 1.4
# If more groups than this share a prefix shingle, merge them first to avoid comparing all pairs.
LARGE_GROUP_THRESHOLD = 32
SIMILAR_SIZE_RATIO = 1.15
MERGING_PASSES = 2


class Grouping(NamedTuple):
    """Candidate ``sets``, their group assignments (``members``) and all cross-group links (``bridges``)."""

    sets: DataFrame
    members: DataFrame
    bridges: DataFrame


class TokenGroupJoin:
    """Similarity self-join over distinct shingle sets. Each set is a row of ``set_id``, ``size`` and ``shingles``."""

    def __init__(self, scratch: Scratch, threshold: Fraction, width: int):
        self._scratch = scratch
        self._threshold = threshold
        self._width = width

    def sets_of(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``shingles``, ``set_id`` and ``size``."""
        shingled = texts.withColumn(
            "shingles", shingle_set(F.col("text"), self._width)
        ).drop("text")
        return shingled.withColumns(
            {
                "set_id": F.xxhash64("shingles"),
                "size": F.array_size("shingles").cast("bigint"),
            }
        )

    def group(self, texts: DataFrame, distinct_sets: DataFrame) -> Grouping:
        """Group ``distinct_sets``, whose rows include ``n_copies`` and the ``first`` text with that set."""
        sets = self._linkable_sets(texts, distinct_sets)
        members, n_members = self._groups(sets)
        trimmed_sets = self._shared_parts(
            sets.join(broadcast_if_few_rows(members, n_members), "set_id")
        )
        prefix_index = self._starts(trimmed_sets)
        for _ in range(MERGING_PASSES):
            group_mapping, n_merged = self._merge_crowds(prefix_index, trimmed_sets)
            if not n_merged:
                break
            members, trimmed_sets = (
                self._scratch.keep(_remap_groups(df, group_mapping, n_merged))
                for df in (members, trimmed_sets)
            )
            prefix_index = self._starts(trimmed_sets)
        prefix_pairs = prefix_index.filter("one.reach >= one.smallest").join(
            prefix_index.toDF("shingle", "two"), "shingle"
        )
        candidates = self._qualifying_groups(
            trimmed_sets, _find_candidate_group_pairs(prefix_pairs)
        )
        return Grouping(
            sets,
            members,
            self._open_groups(
                candidates, trimmed_sets.select("group", "set_id"), trimmed_sets
            ),
        )

    def components(self, grouping: Grouping) -> DataFrame:
        """Return ``set_id`` and ``component`` for every linked set. Unlinked sets may also be included."""
        merge_result = self._connect_groups(grouping.bridges, grouping.members)
        return _remap_groups(grouping.members, *merge_result).toDF(
            "set_id", "component"
        )

    def link_counts(self, grouping: Grouping) -> DataFrame:
        """Count links to copies of other sets (``n_links``) per linked ``set_id``, including within its own group."""
        sets, members, cross_group_links = grouping
        within_group_links = self._open_groups(
            members.toDF("query", "group"), members, sets
        ).filter("query != set_id")
        links = within_group_links.select("query", "set_id").union(
            cross_group_links.selectExpr("stack(2, query, set_id, set_id, query)")
        )
        weighted = join_skew_aware(
            links, sets.select("set_id", "n_copies"), "set_id", source=members
        )
        return weighted.groupBy("query").sum("n_copies").toDF("set_id", "n_links")

    def _reaches(self, overlap: Column, union_size: Column) -> Column:
        return (
            overlap.cast("bigint") * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _connect(self, edges: DataFrame) -> tuple[DataFrame, int]:
        return self._scratch.keep_counted(
            connected_components(self._scratch.keep(edges))
        )

    def _connect_groups(
        self, links: DataFrame, members: DataFrame
    ) -> tuple[DataFrame, int]:
        edges = (
            links.selectExpr("query AS set_id", "group AS other")
            .distinct()
            .join(members, "set_id")
        )
        return self._connect(edges.selectExpr("group AS node", "other"))

    def _linkable_sets(self, texts: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return the sets that may have a link, each with ``n_own``, a lower bound on the shingles unique to it.

        Only shingles at the low end of the hash range are shuffled; the rest are assumed to be shared.
        This is enough to prune most sets and produces no false negatives.
        """
        max_hash = (
            min(int(PREFILTER_MARGIN * (1 - self._threshold) * 2**64), 2**64 - 1)
            - 2**63
        )
        unique_counts = (
            self.sets_of(texts.select("text"))
            .select("set_id", F.explode("shingles").alias("shingle"))
            .filter(F.col("shingle") <= max_hash)
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
            .filter("set_id = last")
            .groupBy("set_id")
            .agg(F.count("*").alias("n_own"))
        )
        set_stats = distinct_sets.join(unique_counts, "set_id", "left").fillna(
            0, "n_own"
        )
        candidates = set_stats.filter(
            self._reaches(F.col("size") - F.col("n_own"), F.col("size"))
        )
        candidates, n_candidates = self._scratch.keep_counted(
            candidates.select("first.row_key", "n_own", "n_copies")
        )
        sets = self.sets_of(
            texts.join(broadcast_if_few_rows(candidates, n_candidates), "row_key")
        )
        return self._scratch.keep(
            top_per_group(sets, ["set_id"], ["row_key"], 1).drop(
                "doc_id", "row_key", "rank"
            )
        )

    def _groups(self, sets: DataFrame) -> tuple[DataFrame, int]:
        """Assign each ``set_id`` to a ``group`` and return the assignments with their row count.

        Sets that share a minimum or maximum hash are compared with the most central set among them.
        Groups are the connected components of the verified links.
        """
        anchor = F.explode(
            F.array(F.element_at("shingles", 1), F.element_at("shingles", -1))
        )
        anchored_sets = sets.withColumn("anchor", anchor)
        leaders, n_leaders = self._scratch.keep_counted(
            _select_group_leaders(anchored_sets)
        )
        candidate_members = join_skew_aware(
            anchored_sets.select("set_id", "anchor"),
            leaders,
            "anchor",
            n_table=n_leaders,
        )
        candidate_members = self._scratch.keep(
            candidate_members.filter("set_id != group")
            .select("group", "set_id")
            .distinct()
        )
        links = self._open_groups(
            leaders.selectExpr("group AS query", "group").distinct(),
            candidate_members,
            sets,
        )
        components, _ = self._connect(
            links.selectExpr("query AS node", "set_id AS other")
        )
        grouped = sets.join(components.toDF("set_id", "group"), "set_id", "left")
        return self._scratch.keep_counted(
            grouped.select("set_id", F.coalesce("group", "set_id").alias("group"))
        )

    def _shared_parts(self, sets: DataFrame) -> DataFrame:
        """Return the sets that may link outside their ``group``, trimmed to cross-group shingles, rarest first.

        ``size`` remains the size of the full set, so cross-group similarities are still exact.
        """
        exploded = sets.select(
            "set_id", "group", "size", F.explode("shingles").alias("shingle")
        )
        is_shared = (F.min("group") != F.max("group")).alias("is_shared")
        shared = (
            exploded.groupBy("shingle")
            .agg(F.count("*").alias("n_sets"), is_shared)
            .filter("is_shared")
        )
        return self._scratch.keep(
            salted_shuffle_join(
                exploded, shared.drop("is_shared"), "shingle", source=exploded
            )
            .groupBy("set_id", "group", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("n_sets", "shingle")))[
                    "shingle"
                ].alias("shingles")
            )
            .filter(self._reaches(F.array_size("shingles"), F.col("size")))
        )

    def _starts(self, sets: DataFrame) -> DataFrame:
        """Build a prefix filter index with one row per prefix ``shingle`` and group.

        If two sets are linked, their rarest shared shingle must be followed by enough shingles in both.
        The ``one`` struct holds the ``group``, its ``count`` of sets, the size of its ``smallest`` set with this
        shingle in its prefix, and ``reach``, the size of the largest set that any such set could link to.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        group_sizes, n_groups = self._scratch.keep_counted(
            sets.groupBy("group").count()
        )
        return self._scratch.keep(
            join_skew_aware(sets, group_sizes, "group", source=sets, n_table=n_groups)
            .select("*", F.posexplode("shingles").alias("index", "shingle"))
            .withColumn(
                "left", (F.array_size("shingles") - F.col("index")).cast("bigint")
            )
            .filter(self._reaches(F.col("left"), F.col("size")))
            .groupBy("shingle", "count", "group")
            .agg(
                F.min("size"),
                F.expr(f"max(left * {numerator + denominator} DIV {numerator} - size)"),
            )
            .toDF("shingle", "count", "group", "smallest", "reach")
            .select(
                "shingle", F.struct("count", "group", "smallest", "reach").alias("one")
            )
        )

    def _merge_crowds(
        self, prefix_index: DataFrame, sets: DataFrame
    ) -> tuple[DataFrame | None, int]:
        """Merge linked groups in hot buckets, where many groups with similar set sizes share a prefix shingle.

        Each group is compared only with the bucket's pivot, the group with the most slack (``reach - smallest``).
        Returns the mapping of merged groups and its row count.
        """
        slack = F.col("one.reach") - F.col("one.smallest")
        prefix_index = prefix_index.withColumn(
            "crowd",
            F.xxhash64("shingle", F.floor(F.log(SIMILAR_SIZE_RATIO, "one.smallest"))),
        )
        buckets = (
            prefix_index.filter(slack >= 0)
            .groupBy("crowd")
            .agg(F.count("*"), F.max(F.struct(slack, "one"))["one"])
        )
        pivots = buckets.toDF("crowd", "n_groups", "two").filter(
            F.col("n_groups") > LARGE_GROUP_THRESHOLD
        )
        pivots, n_pivots = self._scratch.keep_counted(pivots)
        if not n_pivots:
            return None, 0
        group_pairs = _find_candidate_group_pairs(
            join_skew_aware(
                prefix_index, pivots, "crowd", source=prefix_index, n_table=n_pivots
            )
        )
        group_pairs, n_pairs = self._scratch.keep_counted(group_pairs)
        members = sets.select("set_id", "group")
        candidates = join_skew_aware(
            members, group_pairs, "group", source=sets, n_table=n_pairs
        )
        links = self._open_groups(
            candidates.selectExpr("set_id AS query", "asked AS group"), members, sets
        )
        return self._connect_groups(links, members)

    def _qualifying_groups(self, sets: DataFrame, group_pairs: DataFrame) -> DataFrame:
        """Expand group pairs into (``query``, ``group``) candidates, pruned by their similarity upper bound.

        The matrix has one row per group and shingle, with the size of the smallest member containing the shingle.
        Single-set groups skip pruning, since computing the bound would amount to the exact comparison.
        """
        exploded = sets.select("group", "size", F.explode("shingles").alias("shingle"))
        matrix = self._scratch.keep(
            exploded.groupBy("shingle", "group").agg(F.min("size").alias("smallest"))
        )
        group_pairs, n_pairs = self._scratch.keep_counted(group_pairs)
        queries = join_skew_aware(
            sets, group_pairs, "group", source=sets, n_table=n_pairs
        )
        queries = queries.selectExpr(
            "set_id AS query", "size", "asked AS group", "n_asked", "shingles"
        )
        probes = queries.filter("n_asked > 1").withColumn(
            "shingle", F.explode("shingles")
        )
        overlap = F.col("overlap")
        return (
            probes.join(matrix, ["shingle", "group"])
            .groupBy("query", "size", "group")
            .agg(F.count("*").alias("overlap"), F.min("smallest").alias("smallest"))
            .filter(
                self._reaches(
                    overlap, F.col("size") + F.greatest("smallest", overlap) - overlap
                )
            )
            .select("query", "group")
            .union(queries.filter("n_asked = 1").select("query", "group"))
        )

    def _open_groups(
        self, candidates: DataFrame, members: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Compare each ``query`` with every member of its candidate ``group``, returning one row per link.

        Large groups are salted into parts, and their queries are replicated to every part.
        """
        n_parts = F.ceil(F.count("*") / MEMBERS_PER_PART).alias("n_parts")
        large_groups, n_large = self._scratch.keep_counted(
            members.groupBy("group").agg(n_parts).filter("n_parts > 1")
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            with_part_counts = join_skew_aware(
                df, large_groups, "group", "left", n_table=n_large
            ).fillna(1, "n_parts")
            return with_part_counts.selectExpr(*df.columns, f"{salt_expr} AS part")

        shingle_sets = sets.select("set_id", "size", "shingles")
        member_sets = add_salt(members, "pmod(set_id, n_parts)").join(
            shingle_sets, "set_id"
        )
        query_sets = candidates.join(
            shingle_sets.toDF("query", "query_size", "query_shingles"), "query"
        )
        pairs = member_sets.join(
            add_salt(query_sets, "explode(sequence(0, n_parts - 1))"), ["group", "part"]
        )
        sizes = (F.col("size"), F.col("query_size"))
        threshold = self._threshold
        overlap = F.array_size(F.array_intersect("shingles", "query_shingles")).cast(
            "bigint"
        )
        is_link = (
            overlap * (threshold.numerator + threshold.denominator)
            >= sum(sizes) * threshold.numerator
        )
        passes_size_filter = self._reaches(F.least(*sizes), F.greatest(*sizes))
        return pairs.filter(passes_size_filter & is_link).select(
            "query", "group", "set_id"
        )


def _find_candidate_group_pairs(prefix_pairs: DataFrame) -> DataFrame:
    """Return the distinct group pairs whose prefix index entries, ``one`` and ``two``, have compatible sizes.

    ``group`` is the group with fewer sets, ``asked`` is the group to probe and ``n_asked`` is its set count.
    """
    return (
        prefix_pairs.filter(
            "one.group != two.group AND one.reach >= two.smallest AND two.reach >= one.smallest"
        )
        .selectExpr(
            "least(one, two).group",
            "greatest(one, two).group",
            "greatest(one, two).count",
        )
        .toDF("group", "asked", "n_asked")
        .distinct()
    )


def _remap_groups(df: DataFrame, group_mapping: DataFrame, n_merged: int) -> DataFrame:
    """Replace each ``group`` with the group it was merged into, if any."""
    joined = join_skew_aware(
        df,
        group_mapping.toDF("group", "merged"),
        "group",
        "left",
        source=df,
        n_table=n_merged,
    )
    return joined.withColumn("group", F.coalesce("merged", "group")).select(*df.columns)


def _select_group_leaders(anchored_sets: DataFrame) -> DataFrame:
    """Select a leader for each ``anchor`` shared by several sets, returning its id as ``group``.

    A more central leader links to more sets, but any choice gives the same components. The candidates are
    the sets with the lowest fraction of unique shingles, and the one most similar to the others is selected.
    """
    order = [F.col("n_own") / F.col("size"), F.desc("n_copies"), "set_id"]
    sketches = anchored_sets.withColumn(
        "shingles", F.slice("shingles", 1, SHINGLES_PER_SAMPLE)
    )
    return (
        top_per_group(
            sketches.withColumn("lot", F.pmod("set_id", N_BUCKETS)),
            ["anchor", "lot"],
            order,
            CANDIDATES_PER_BUCKET,
        )
        .groupBy("anchor")
        .agg(collect_in_rank_order(F.struct("set_id", "shingles")).alias("sets"))
        .filter(F.array_size("sets") > 1)
        .select(
            "anchor",
            F.get("sets.set_id", most_central_index("sets.shingles")).alias("group"),
        )
    )
