"""Test that word-by-word encoding produces the same token ids as the reference tokenizers do on full texts."""

from __future__ import annotations

import json
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from waypost.llm import tokenising
from waypost.llm.tokenising import Vocabulary
from waypost.llm.worker_memory import ExpiringCache

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    "\N{BOM}",
]
TEXT_FRAGMENTS = [
    *SPACES,
    *"    \n\x00\N{COMBINING ACUTE ACCENT}'.,1éΣİ文\U0001f600",
    "  ",
    "s",
    "The",
    "'ll",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
edge_case_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
edge_case_texts = st.lists(edge_case_text | st.text(), min_size=1, max_size=20)


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    batches = vocabulary.encode(pa.array(texts, pa.string()))
    return [
        token_ids.tolist()
        for ids, counts in batches
        for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokenising, "MAX_REMEMBERED", 300)
    vocabulary = Vocabulary.read(name)
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    assert tokenising._is_word_local(json.loads(vocabulary.content))

    @settings(derandomize=True, database=None, deadline=None, max_examples=300)
    @given(edge_case_texts)
    def assert_matches_reference(texts):
        assert encode_texts(vocabulary, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_non_word_local_tokenizers_fall_back_to_full_text_encoding():
    texts = ["two  words\nmore", "", " "]
    spm_vocabulary = Vocabulary.read("piece_bpe_32k.model")
    assert encode_texts(spm_vocabulary, texts) == SentencePieceProcessor(
        model_proto=spm_vocabulary.content
    ).encode(texts)

    config = json.loads(Vocabulary.read("byte_bpe_50k.json").content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    actual = encode_texts(Vocabulary("tokenizers", json.dumps(config).encode()), texts)
    assert actual == [tokenizer.encode(text).ids for text in texts]


def test_worker_cache_evicts_entries_after_idle_timeout():
    long_ttl_cache, short_ttl_cache = (
        ExpiringCache(lambda key: [key], idle_seconds) for idle_seconds in (60, 0.01)
    )
    retained = long_ttl_cache("a")
    evicted = short_ttl_cache("a")
    time.sleep(0.5)
    assert long_ttl_cache("a") is retained and short_ttl_cache("a") is not evicted
