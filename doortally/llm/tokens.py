"""Batch tokenization of texts using a ``tokenizers`` file."""

import functools
import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers

from doortally.llm.arrays import (
    split_batches_by_bytes,
    get_bytes_and_offsets,
    lengths_to_offsets,
    pack,
    unpack,
)
from doortally.llm.runtime import Batches
from doortally.sources import files

# Token ids are serialized into binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

_BATCH_BYTES = 3 << 20
_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 128
# A space followed by Latin letters, which a byte-level pre-tokenizer passes to the model unsplit.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"


def load_default_tokenizer() -> str:
    """Return the URI of the byte-level BPE tokenizer file in the local ``TOKENIZER_DIR`` folder."""
    return "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer for use in Spark tasks. Its file is read once and broadcast; its size is independent of the data."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, location: str | None = None, end_id: int = 0
    ) -> "Vocabulary":
        definition = files.read_bytes(
            spark, location or load_default_tokenizer()
        ).decode()
        return cls(spark.sparkContext.broadcast(definition), end_id)

    def narrowest_type(self) -> np.dtype:
        """Return the smallest unsigned dtype that can hold every token id."""
        ids = Tokenizer.from_str(self.definition.value).get_vocab().values()
        return np.min_scalar_type(max(self.end_id, *ids)).newbyteorder("<")

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield size-bounded batches, each with the token ids of its ``text`` column and their row offsets.

        The only special token added is ``end_id``, after each text. Null texts are treated as empty.
        """
        encoder = _get_encoder(self.definition.value)
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(self._ids(text or ""), ID_TYPE) for text in texts.to_pylist()
        ]
        return np.concatenate(
            [np.zeros(0, ID_TYPE), *ids_per_text]
        ), lengths_to_offsets([len(ids) for ids in ids_per_text])

    def _ids(self, text: str | list[str]) -> list[int]:
        is_pretokenized = isinstance(text, list)
        return self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids


class WordEncoder(TextEncoder):
    """Caches token ids per word. For plain byte-level tokenizers, it matches ``TextEncoder`` at several times the speed.

    Such a tokenizer never merges whitespace with a preceding visible character, or punctuation with a preceding
    letter. Texts can therefore be split at those positions and each word encoded independently. The cache is bounded.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        # A byte-level token string has one character per byte.
        token_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        self._token_bytes = np.array(
            [
                token_lengths.get(token_id, 0)
                for token_id in range(max(token_lengths) + 1)
            ]
        )
        special_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        delimiters = set(" \n" + string.punctuation).difference(special_token_chars)
        self._may_open = bytes(chr(byte) in delimiters for byte in range(256))
        self._known: dict[bytes, bytes] = {}

    @staticmethod
    def suits(definition: dict) -> bool:
        pre_tokenizer = definition["pre_tokenizer"] or {}
        model = definition["model"]
        return (
            definition["normalizer"] is None
            and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and model.get("type") == "BPE"
            and not any(
                model.get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and sum(len(token) == 1 for token in model["vocab"]) >= 256
            and all(
                all("!" <= character <= "~" for character in token["content"])
                and not (
                    token["lstrip"]
                    or token["rstrip"]
                    or token["single_word"]
                    or token["content"].isalpha()
                )
                for token in definition["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        if not len(data):
            return np.zeros(0, ID_TYPE), text_offsets
        split_offsets = self._cuts(data, text_offsets)
        dict_array = pack(data, split_offsets).dictionary_encode()
        ids, word_offsets = unpack(
            self._ids_of_words(dict_array.dictionary).take(dict_array.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and of positions where the tokenizer is guaranteed to split."""
        candidates = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._may_open), bool)
        )
        delimiter, prev1, prev2, prev3 = (
            data.take(candidates - lag, mode="clip") for lag in range(4)
        )
        # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
        after_visible = (
            (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        starts_word = np.where(delimiter <= 0x20, after_visible, _is_letter(prev1))
        line_starts = candidates[starts_word & (delimiter == 0x0A)] + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[starts_word]] = is_boundary[text_offsets] = True
        is_boundary[line_starts[_is_letter(data.take(line_starts, mode="clip"))]] = True
        return np.flatnonzero(is_boundary)

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        # Frequent words tend to be cached early, so evict the newest entries first.
        while len(self._known) > _REMEMBERED_WORDS:
            self._known.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(~ids.astype(bool))
        uncached_words = distinct_words.take(cache_misses).cast(pa.string())
        is_plain = pc.match_substring_regex(
            uncached_words, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for mask, encode in ((is_plain, self._ids_of_plain), (~is_plain, self._ids)):
            ids[cache_misses[mask]] = self._encode_words(
                uncached_words.filter(mask), encode
            ).to_numpy(zero_copy_only=False)
        self._known.update(zip(words[cache_misses], ids[cache_misses], strict=True))
        return pa.array(ids, pa.binary())

    def _ids_of_plain(self, words: list[str]) -> list[int]:
        """Call the model directly. Pre-tokenization would find no splits and take twice as long as the other steps."""
        normalized = normalizers.ByteLevel().normalize_str("".join(words))
        tokenize = self.tokenizer.model.tokenize
        space = normalized[0]
        return [
            token.id
            for word in normalized[1:].split(space)
            for token in tokenize(space + word)
        ]

    def _encode_words(
        self, words: pa.Array, encode: Callable[[list[str]], list[int]]
    ) -> pa.Array:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        ids_per_chunk = (
            encode(strings[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(ids_per_chunk), ID_TYPE)
        return pack(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                get_bytes_and_offsets(words)[1],
            ),
        )


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return an encoder that is cached per Python worker and reused across tasks."""
    # Spark allocates one core per task, so tokenizer threads would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder_cls = (
        WordEncoder if WordEncoder.suits(json.loads(definition)) else TextEncoder
    )
    return encoder_cls(Tokenizer.from_str(definition))
