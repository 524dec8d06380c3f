"""Rule-based tagging from an editor-maintained keyword table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.listings import listing_text
from waypost.functions.text import mark_word_boundaries, split_words
from waypost.operators.joins import join_skew_aware


def tag_by_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the matching keyword rules per ``place_id`` and ``tag``.

    Any text that contains a whole keyword also contains its longest word. That word is used as
    the join key, and the full phrase is checked only after the join, so the cost per place does
    not grow with the number of unrelated rules.
    """
    longest_word = F.array_max(
        F.transform(
            split_words("keyword"),
            lambda word: F.struct(F.length(word), word.alias("word")),
        )
    )
    phrases = rules.filter("keyword != ''").select(
        "tag",
        longest_word["word"].alias("word"),
        mark_word_boundaries("keyword").alias("phrase"),
    )
    texts = places.select(
        "place_id", listing_text("place_name", "place_type").alias("text")
    )
    place_words = texts.withColumn(
        "word", F.explode(F.array_distinct(split_words("text")))
    )
    return (
        join_skew_aware(place_words, phrases, "word", source=place_words)
        .filter(mark_word_boundaries("text").contains(F.col("phrase")))
        .groupBy("place_id", "tag")
        .agg(F.count("*").alias("n_rules"))
    )
