"""Broadcast a tokenizer to executors and encode distinct words rather than every occurrence."""

from __future__ import annotations

import os
from array import array
from functools import cached_property, lru_cache
from itertools import batched, islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.kernels import from_bytes, to_bytes, to_lists

# Limits for each worker's token id cache: number of words, and word length in characters.
REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
# Small batches are faster than large ones, which hold all their encodings in memory at once.
_WORDS_PER_CALL = 16

# If a tokenizer handles this text differently word by word, fall back to encoding whole texts.
_VALIDATION_TEXT = "It's 12345,6 o'clock!\n\nÉtés,  (x):\n\t{a.b}; 中文 。\r\n Σο. 1 2 a? b;\nc: d, e. "


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_BYTES = _make_byte_mask(ascii_letters.encode())
_WORD_START_BYTES = _make_byte_mask(b" \n.,;:!?")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = _make_byte_mask(b"\x80\x81\x9a\xa0\xc2")


class BroadcastTokenizer:
    """A Hugging Face tokenizer definition, broadcast so that executors need no local copy.

    A relative ``file`` is resolved against ``folder``, which defaults to the TOKENIZER_DIR
    environment variable.
    """

    def __init__(self, spark: SparkSession, file: str, folder: str | None = None):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        self._definition = spark.sparkContext.broadcast(
            path.read_text(encoding="utf-8")
        )

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, whose word cache is reused across tasks."""
        return _load_encoder(self._definition.value)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


def find_word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in UTF-8 ``data``, including ``text_bounds``.

    A word ends where whitespace begins or where punctuation follows a letter. Common pre-tokenizers
    split at these positions regardless of context, so no token spans a boundary.
    """
    candidates = np.flatnonzero(_WORD_START_BYTES[data])
    prev_byte = data.take(candidates - 1, mode="clip")
    second_prev_byte = data.take(candidates - 2, mode="clip")
    after_space = (prev_byte <= 32) | (prev_byte >= 128) & _UNICODE_SPACE_BYTES[
        second_prev_byte
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] <= 32, ~after_space, _LETTER_BYTES[prev_byte]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Produces the wrapped tokenizer's ids without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_bounds = to_bytes(texts)
        word_bounds = (
            find_word_bounds(data, text_bounds)
            if self.splits_at_words
            else np.unique(text_bounds)
        )
        words = from_bytes(data, word_bounds).dictionary_encode()
        encoded_words = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, id_offsets = to_bytes(encoded_words.take(words.indices))
        return to_lists(
            id_bytes.view(np.int32),
            id_offsets[np.searchsorted(word_bounds, text_bounds)] // 4,
        )

    def _encode_words(self, words: list[str]) -> pa.BinaryArray:
        cache = self._remembered
        encoded = list(map(cache.get, words))
        for misses in batched(
            [i for i, ids in enumerate(encoded) if ids is None], _WORDS_PER_CALL
        ):
            for i, ids in zip(misses, self._library_ids([words[i] for i in misses])):
                encoded[i] = array("i", ids).tobytes()
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    cache[words[i]] = encoded[i]
        # Evict the newest entries first, since frequent words tend to be cached early.
        for word in list(
            islice(reversed(cache), max(0, len(cache) - REMEMBERED_WORDS))
        ):
            del cache[word]
        return pa.array(encoded, pa.binary())

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def splits_at_words(self) -> bool:
        """Whether word-by-word encoding gives the same splits and ids as whole-text encoding."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return False
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        text = _VALIDATION_TEXT + "".join(
            f"a  {token.content}  b " for token in added_tokens
        )
        data, bounds = to_bytes(pa.array([text]))

        def tokenize(parts: list[str]) -> tuple[list[str], list[int]]:
            splits = [
                split
                for part in parts
                for split, _ in pre_tokenizer.pre_tokenize_str(part)
            ]
            return splits, [
                token_id for ids in self._library_ids(parts) for token_id in ids
            ]

        return tokenize([text]) == tokenize(
            from_bytes(data, find_word_bounds(data, bounds)).to_pylist()
        )

    @cached_property
    def is_byte_level(self) -> bool:
        """Whether the tokens of a text concatenate to exactly its original bytes."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        """The raw bytes of each token in a byte-level vocabulary, indexed by token id."""
        # Byte-level vocabularies keep printable Latin-1 bytes as is and map the rest to U+0100 onward.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        to_latin1 = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        bytes_by_id = {
            token_id: (
                token.encode()
                if token_id in added_tokens
                else token.translate(to_latin1).encode("latin")
            )
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)], pa.binary()
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return np.diff(to_bytes(self.spellings)[1])
