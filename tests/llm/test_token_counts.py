"""Test token counts against the tokenizers library, and the reuse of cached counts."""

from __future__ import annotations

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, read_sample_table
from tests.support import assert_same_rows
from waypost.llm.queries import COUNTING_TOKENIZER, document_token_counts
from waypost.llm.token_counts import count_tokens
from waypost.llm.tokenising import Vocabulary

ROWS = [
    (1, "é <|endoftext|>"),
    (1, "é <|endoftext|>"),
    (2, None),
    (3, ""),
    (None, "no id"),
    (4, "long text " * 50_000),
]
ROWS += [(n, "a copied text") for n in range(10, 60)]


def reference_token_counts(tokenizer_name: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_buffer(Vocabulary.read(tokenizer_name).content)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


def test_query_counts_match_reference_tokenizer(spark, tiny_dir):
    rows = list(
        read_sample_table(tiny_dir, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    expected = [
        (*row, row[2] > 512) for row in reference_token_counts(COUNTING_TOKENIZER, rows)
    ]
    assert_same_rows(document_token_counts(spark, tiny_dir), expected)


def test_duplicate_cache_entries_and_normalised_variants_resolve_to_one_count(
    spark, tmp_path
):
    vocabulary = Vocabulary.read(COUNTING_TOKENIZER)
    docs = create_documents_df(spark, [(1, "word"), (2, "  word ")])
    count_tokens(docs, vocabulary, tmp_path, normalise=F.trim)
    spark.read.parquet(str(tmp_path)).write.mode("append").partitionBy(
        "tokenizer"
    ).parquet(str(tmp_path))
    assert_same_rows(
        count_tokens(docs, vocabulary, tmp_path, normalise=F.trim),
        [(1, 4, 1, True), (2, 4, 1, True)],
    )
