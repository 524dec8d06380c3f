"""Run a pretrained tokenizer inside Spark tasks, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.metadata import version
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from waypost.llm.words import (
    SLICE_BYTES,
    Words,
    run_indices,
    run_starts,
    slice_by_bytes,
)
from waypost.llm.worker_memory import ExpiringCache

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
MAX_FILE_BYTES = 64 * 2**20
# Maximum number of words plus token ids cached per worker (about 80 MB).
MAX_REMEMBERED = 14_000_000
TEXTS_PER_CALL = 128
IDLE_SECONDS = 15

# Tokenizer pipeline steps known never to look past the end of a word into the following whitespace.
WORD_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_LOCAL_SPLITTERS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialised with tasks so executors do not need a copy of the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Read a tokenizers ``.json`` or sentencepiece ``.model`` file. ``directory`` defaults to TOKENIZER_DIR."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in LIBRARIES or path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is not a .json or .model tokenizer of at most {MAX_FILE_BYTES} bytes"
            )
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a SHA-256 digest of the file contents and the tokenizer library's name and version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode texts in chunks, yielding each chunk's concatenated token ids and per-text token counts.

        The ids match the library's output for the full text, without added special tokens, truncation or padding.
        """
        return (
            _encoder_cache(self).encode(chunk)
            for chunk in slice_by_bytes(texts, 2 * SLICE_BYTES)
        )


class _WordCache:
    """Token id cache keyed by sorted word hashes. ``starts`` and ``counts`` locate each word's ids in ``pool``."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.int64)
        self.starts, self.counts = np.zeros((2, 0), np.int32)
        self.pool = np.zeros(0, np.uint32)

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the word hashes that are not cached."""
        return np.searchsorted(self.hashes, hashes, "left") == np.searchsorted(
            self.hashes, hashes, "right"
        )

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add new words to the cache. The words must be sorted by hash."""
        positions = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, positions, hashes)
        self.starts = np.insert(
            self.starts, positions, len(self.pool) + run_starts(counts)
        )
        self.counts = np.insert(self.counts, positions, counts)
        self.pool = np.append(self.pool, ids)

    def make_room(self) -> None:
        """Evict the newer half of the cache when it is full, since frequent words tend to be seen first."""
        if len(self.pool) + len(self.hashes) > MAX_REMEMBERED:
            midpoint = len(self.pool) // 2
            keep_mask = self.starts + self.counts < midpoint
            self.hashes, self.starts, self.counts = (
                self.hashes[keep_mask],
                self.starts[keep_mask],
                self.counts[keep_mask],
            )
            self.pool = self.pool[:midpoint]


class _Encoder:
    """A loaded tokenizer. If it encodes words independently, it is only called for uncached words."""

    def __init__(self, vocabulary: Vocabulary):
        self._memory = _WordCache()
        if vocabulary.library == "sentencepiece":
            self._by_word = False
            self._model = SentencePieceProcessor(
                model_proto=vocabulary.content, num_threads=1
            )
        else:
            # Disable tokenizer parallelism because Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._by_word = _is_word_local(json.loads(vocabulary.content))
            self._model = Tokenizer.from_buffer(vocabulary.content)
            self._model.no_truncation()
            self._model.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._run(texts.to_pylist())
        words = _split_after_words(texts)
        cache = self._memory
        distinct, codes = words.distinct()
        hash_order = np.argsort(distinct.hashes)
        cache.make_room()
        misses = hash_order[cache.lacks(distinct.hashes[hash_order])]
        cache.add(
            distinct.hashes[misses], *self._run(_decode_words(distinct.take(misses)))
        )

        entries = np.empty_like(hash_order)
        entries[hash_order] = np.searchsorted(cache.hashes, distinct.hashes[hash_order])
        starts = cache.starts[entries][codes]
        counts = cache.counts[entries][codes]
        return cache.pool[run_indices(starts, counts)], np.bincount(
            words.owners, counts, len(texts)
        ).astype(np.int64)

    def _run(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = array("I"), array("q")
        for batch in map(list, batched(texts, TEXTS_PER_CALL)):
            if isinstance(self._model, SentencePieceProcessor):
                encoded = self._model.encode(batch)
            else:
                encoded = [
                    encoding.ids
                    for encoding in self._model.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                ]
            ids.extend(chain.from_iterable(encoded))
            counts.extend(map(len, encoded))
        return np.asarray(ids, np.uint32), np.asarray(counts, np.int64)


_encoder_cache = ExpiringCache(_Encoder, IDLE_SECONDS)


def _is_word_local(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same token ids as encoding the full text."""
    normaliser = config["normalizer"] or {"normalizers": []}
    splitter = config["pre_tokenizer"] or {}
    first_splitter, *later_splitters = splitter.get("pretokenizers") or [splitter]
    return (
        all(
            step in WORD_LOCAL_NORMALISERS
            for step in normaliser.get("normalizers", [normaliser])
        )
        and first_splitter in WORD_LOCAL_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in later_splitters)
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _split_after_words(texts: pa.Array) -> Words:
    """Split texts wherever a space or line feed follows a word, preserving all bytes."""
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy())
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # Do not split after a character that may itself be whitespace. In UTF-8 these start with C2 or E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(boundaries, text_ends), prepend=0),
    )
    return Words(data, np.diff(boundaries), text_indices)


def _decode_words(words: Words) -> list[str]:
    data = words.symbols.tobytes()
    return [
        data[start:end].decode()
        for start, end in pairwise([0, *np.cumsum(words.lengths).tolist()])
    ]
