"""Test that sequence packing is lossless, leaves no gaps, and orders documents along a valid Hilbert curve."""

from __future__ import annotations

import zlib
from itertools import product
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows
from waypost.llm.curves import hilbert_keys
from waypost.llm.packing import pack_documents
from waypost.llm.queries import PACKING_TOKENIZER, packed_pieces
from waypost.llm.tokenising import Vocabulary

EOS_TOKEN_ID = 70_000


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(PACKING_TOKENIZER)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_query_packs_every_token_once_in_hilbert_order(spark, tiny_dir, vocabulary):
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    docs = read_sample_table(tiny_dir, "documents")
    ids_by_doc = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in zip(docs.doc_id, docs.text)
    }
    pieces = packed_pieces(spark, tiny_dir).orderBy("sequence_id", "offset").collect()
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    position = 0
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert 0 < piece.length <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4").tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )


def test_similar_documents_share_sequences_regardless_of_partitioning(
    spark, vocabulary
):
    docs = create_documents_df(
        spark,
        [
            (n, generate_text(Random(n), 80, lang), lang)
            for n, lang in enumerate(list(SYLLABLES) * 100)
        ],
    )
    pieces = pack_documents(docs, vocabulary, EOS_TOKEN_ID)
    lang_counts = (
        pieces.join(docs.select("doc_id", "lang"), "doc_id")
        .toPandas()
        .groupby("sequence_id")
        .lang.nunique()
    )
    assert (lang_counts == 1).mean() > 0.7
    assert_same_rows(
        pack_documents(docs.repartition(2), vocabulary, EOS_TOKEN_ID), pieces
    )
