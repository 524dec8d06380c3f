"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import chain, combinations
from random import Random

import pytest

from tests.llm.corpus import create_documents_df, generate_text, compute_component_ids
from tests.support import assert_same_rows, run_sql
from waypost.llm import token_groups
from waypost.llm.jaccard import drop_near_duplicates, find_near_duplicate_components
from waypost.llm.queries import NEAR_DUPLICATE_DOCUMENTS_SQL, near_duplicate_documents


def brute_force(
    rows: list[tuple], threshold_pct: int, shingle_size: int
) -> list[tuple]:
    texts = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    ids = [doc_id for doc_id, _ in rows]
    degrees = Counter(chain.from_iterable(edges))
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            compute_component_ids(ids, edges),
            (degrees[row] for row in range(len(rows))),
        )
    )


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def make_edge_case_rows() -> list[tuple]:
    """Build clusters around the threshold, transitive chains, texts of only shared passages, and other edge cases."""
    rng, texts = Random(4), []
    for n_words in (12, 40, 90, 300):
        base = generate_text(rng, n_words).split()
        for edit_rate in [0.002, 0.01, 0.02, 0.03] * 10:
            texts.append(
                " ".join(
                    rng.choice("abc") if rng.random() < edit_rate else word
                    for word in base
                )
            )
    texts += [
        make_numbered_words("chain", start, start + 74) for start in range(0, 400, 10)
    ]
    template = generate_text(rng, 100)
    passages = [generate_text(rng, rng.randint(6, 60)) for _ in range(7)]
    texts += [f"{template} {generate_text(rng, n)}" for n in range(8, 40)]
    texts += [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(80)]
    texts += [" ".join(rng.choices("xy", k=rng.randint(1, 70))) for _ in range(80)]
    texts += [
        make_numbered_words("tie", 0, 7),
        make_numbered_words("tie", 0, 8),
        make_numbered_words("tie", 0, 10),
    ]
    texts += [
        make_numbered_words("long", 0, 30_000),
        make_numbered_words("long", 4_000, 34_000),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Few  WORDS",
        "few\twords\n",
        "few words É",
        "few words é",
        "few\xa0words",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (None, template),
        (None, "nameless"),
        (1, "another text of one id"),
    ]


def test_query_matches_reference_sql(spark, small_dir):
    _, expected = run_sql(NEAR_DUPLICATE_DOCUMENTS_SQL, small_dir)
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(near_duplicate_documents(spark, small_dir), expected)


@pytest.mark.parametrize("has_original", [True, False])
def test_avoids_pairwise_comparison_of_borderline_cluster_members(
    spark, monkeypatch, has_original
):
    rng = Random(2)
    probe_counts = []
    open_groups = token_groups.TokenGroupJoin._open_groups
    base = make_numbered_words("w", 0, 150).split()
    texts = [
        " ".join(f"edit{n}" if rng.random() < 0.03 else word for word in base)
        for n in range(600)
    ]

    def spy_open_groups(join, probes, members, sets):
        probe_counts.append(probes.count())
        return open_groups(join, probes, members, sets)

    monkeypatch.setattr(token_groups.TokenGroupJoin, "_open_groups", spy_open_groups)
    rows = list(
        enumerate(
            dict.fromkeys(text for text in texts if has_original or "edit" in text)
        )
    )
    actual = find_near_duplicate_components(create_documents_df(spark, rows))
    assert_same_rows(
        actual.drop("kept", "row_key"), [row[:3] for row in brute_force(rows, 75, 5)]
    )
    assert sum(probe_counts) < 2 * len(rows)


def test_keeps_one_row_per_near_duplicate_group(spark):
    base = generate_text(Random(1), 80)
    rows = [(n, f"{base} variant{n}") for n in range(10, 1010)] + [
        (n, base) for n in range(2000, 2500)
    ]
    docs = create_documents_df(
        spark,
        [
            *rows,
            rows[0],
            (None, base),
            (1, None),
            (2, None),
            (3, "alone"),
            (3, "same id"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == {
        10: 1,
        1: 1,
        2: 1,
        3: 2,
    }
