"""Tokenize documents using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from daylake.errors import SettingsError
from daylake.llm import arrays, words
from daylake.llm.documents import sanitize_utf8_documents
from daylake.llm.tasks import Columns, map_texts

# Maximum number of words in a worker's token id cache, about 80 MB.
MAX_CACHED_WORDS = 1_500_000
# Larger slices have proportionally fewer distinct words.
_SLICE_BYTES = 7 << 20
_BYTES_PER_CALL = 1 << 16
# Matches words of lowercase Latin letters, which the normalizers and regex splitter below leave unchanged.
_PLAIN_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"

# With these normalizers and pre-tokenizers, no token crosses whitespace or a letter-to-punctuation boundary.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, vocabulary size and end-of-document token id."""

    definition: str
    size: int
    end_id: int

    @classmethod
    def load(cls, file_name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file from `folder` (default: TOKENIZER_DIR). Executors don't need the file."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise SettingsError("give the tokenizer's folder or set TOKENIZER_DIR")
        definition = Path(folder, file_name).read_text(encoding="utf-8")
        return cls(
            definition,
            max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1),
            end_id,
        )


def tokenize(
    docs_df: DataFrame, vocabulary: Vocabulary, dtype: str = "<u4"
) -> DataFrame:
    """Return each document's packed token `ids`, terminated by `end_id`. An empty text produces only `end_id`."""
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _get_encoder(broadcast_vocab.value.definition).encode(
            batch["text"]
        )
        terminated_ids = np.insert(
            ids.astype(dtype), offsets[1:], broadcast_vocab.value.end_id
        )
        return batch["doc_id"], arrays.to_binary(
            terminated_ids, offsets + np.arange(len(offsets))
        )

    return map_texts(
        sanitize_utf8_documents(docs_df),
        encode_batch,
        "doc_id long, ids binary",
        _SLICE_BYTES,
    )


class Encoder:
    """A caching tokenizer wrapper that produces the same ids as tokenizing each full text.

    If the definition guarantees that words are tokenized independently, each distinct word is tokenized
    once and cached, which is over ten times faster. Otherwise it falls back to tokenizing full texts.
    """

    def __init__(self, definition: str, cached_words: int = MAX_CACHED_WORDS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(definition))
        self._cached_words = cached_words
        # Cached words and their ids, plus sorted hashes and their cache indices. A sentinel keeps them non-empty.
        self._words = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._places = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        if self._wordwise:
            pretokens = _pretokenize(texts)
            ids = self._look_up(pretokens.values)
            offsets = pretokens.bounds
        else:
            ids = self._run_tokenizer(texts)
            offsets = np.arange(len(texts) + 1)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def _look_up(self, pretokens: pa.Array) -> pa.ListArray:
        if len(self._words) > self._cached_words:
            # Frequent words tend to be cached early, so evict the newer half.
            n_retained = self._cached_words // 2 + 1
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
            self._hashes, self._places = (
                self._hashes[self._places < n_retained],
                self._places[self._places < n_retained],
            )
        encoded = pretokens.dictionary_encode()
        hashes = words.hash_words(encoded.dictionary)
        cache_indices = self._places[np.searchsorted(self._hashes, hashes)]
        cache_misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), encoded.dictionary)
        )
        if len(cache_misses):
            cache_indices[cache_misses] = self._learn(
                encoded.dictionary.take(cache_misses), hashes[cache_misses]
            )
        return self._ids.take(cache_indices).take(encoded.indices)

    def _learn(self, new_words: pa.BinaryArray, hashes: np.ndarray) -> np.ndarray:
        """Tokenize and cache new words, and return their cache indices."""
        texts = new_words.view(pa.string())
        is_plain = np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
        cache_indices = (
            len(self._words)
            - 1
            + np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
        )
        ids = self._run_model(texts.filter(is_plain)), self._run_tokenizer(
            texts.filter(~is_plain)
        )
        self._words = pa.concat_arrays(
            [self._words, new_words.filter(is_plain), new_words.filter(~is_plain)]
        )
        self._ids = pa.concat_arrays([self._ids, *ids])
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._places = np.insert(self._places, insert_positions, cache_indices[order])
        return cache_indices

    def _run_model(self, plain_words: pa.StringArray) -> pa.ListArray:
        """Run only the ByteLevel and model steps, a quarter of the tokenizer's runtime. ByteLevel uses Ġ for a space."""
        joined = " ".join(plain_words.to_pylist()) + " "
        ((byte_level_text, _),) = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(joined)
        tokenize_word = self._tokenizer.model.tokenize
        return pa.array(
            [
                [token.id for token in tokenize_word(word)]
                for word in byte_level_text.split("Ġ")
                if word
            ],
            self._ids.type,
        )

    def _run_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for start, stop in arrays.split_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:stop].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Spark allocates one core per task, so the library must not start its own threads.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def _is_wordwise(definition: dict) -> bool:
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_SPLITTERS
        and not definition["model"].get("dropout")
        and all(
            token.startswith("<|") and token.strip("<|>").isalnum()
            for token in added_tokens
        )
    )


def _pretokenize(texts: pa.Array) -> words.Words:
    """Split texts into words, separating trailing punctuation and lowercasing first letters to reduce cardinality."""
    data, offsets = words.to_padded_bytes(texts)
    in_word = ~words.is_whitespace(data)
    is_word_start = in_word & ~words.shift_mask(in_word)
    # Skip capitals before a combining mark: the lowercase letter may compose under NFC where the uppercase doesn't.
    capital_positions = np.flatnonzero(
        is_word_start & words.in_ascii_range(data, "A", "Z")
    )
    data[capital_positions[data[capital_positions + 1] < 0xCC]] |= 0x20
    punct_positions = np.flatnonzero(
        (data == ord("."))
        | (data == ord(","))
        | (data == ord("!"))
        | (data == ord("?"))
    )
    is_word_start[
        punct_positions[
            words.in_ascii_range(data[punct_positions - 1] | np.uint8(0x20), "a", "z")
        ]
    ] = True
    return words.split_by_mask(data, offsets, in_word, is_word_start)
