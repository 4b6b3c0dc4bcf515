"""Batch-encode texts to token ids, running the tokenizer only once per distinct word."""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quadframes.llm.batches import build_byte_mask, split_at_offsets, to_utf8_buffers

MAX_CACHED_WORDS = 500_000

_WORDS_PER_CALL = 2_000
_GAPS, _STOPS = " \n", ".,!?;:"
_IS_WHITESPACE = build_byte_mask(_GAPS.encode())
_IS_PUNCTUATION = build_byte_mask(_STOPS.encode())
_IS_LETTER = build_byte_mask(string.ascii_letters.encode())

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_IN_WIDE_SPACE = build_byte_mask(b"\x80\x81\x9a\xc2")


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` if the tokenizer's ids could depend on more than one word."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(_GAPS + _STOPS)
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be byte-level, without normaliser or prefix space"
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets no token spans: where whitespace begins or punctuation follows a letter."""
    is_visible = data > ord(" ")
    is_visible[1:] &= (data[1:] < 0x80) | ~_MAY_BE_IN_WIDE_SPACE[data[:-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & _IS_WHITESPACE[data[1:]]
    before_punct = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    is_boundary[before_punct[_IS_LETTER[data[before_punct]]] + 1] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Produces the same ids as a byte-level tokenizer, using a bounded cache of encoded words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_ids = range(self._tokenizer.get_vocab_size())
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(i)) for i in token_ids]
        )
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        texts = [self._tokenizer.decode([token_id]) for token_id in token_ids]
        self._ends_line = np.array([text.endswith("\n") for text in texts])
        self._is_stop = np.array(
            [bool(re.search(r"""[.!?]["')\]]*\Z""", text)) for text in texts]
        )
        self._opens_word = np.array([text.startswith(" ") for text in texts])
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the n + 1 offsets that delimit the texts."""
        data, offsets = to_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        encoded = split_at_offsets(data, boundaries).dictionary_encode()
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset in ``ids`` of each line or sentence."""
        is_end = self._ends_line[ids]
        punct_indices = np.flatnonzero(self._is_stop[ids[:-1]])
        is_end[punct_indices[self._opens_word[ids[punct_indices + 1]]]] = True
        return np.flatnonzero(is_end) + 1

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding any cache misses.

        The cache fills with the first words seen, which tend to be the most common.
        """
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if len(self._words) < MAX_CACHED_WORDS and ids.nbytes < 64 * MAX_CACHED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        id_chunks = [np.empty(0, np.uint32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = word_strings[start : start + _WORDS_PER_CALL].tolist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        token_offsets = np.concatenate([[0], np.cumsum(self._token_bytes[ids])])
        _, word_offsets = to_utf8_buffers(words)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )
