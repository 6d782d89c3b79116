"""Batch-encode texts with a ``tokenizers`` definition, using a word cache to minimise tokenizer work.

Most words in a corpus are repeats. If tokenization never crosses whitespace, each distinct word is encoded once
and then served from the cache. The tokenizer is probed to determine which optimisations leave its ids unchanged.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import batched
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from applytics.llm.arrays import from_binary, lengths_to_offsets, to_binary
from applytics.llm.words import IS_NON_WHITESPACE, TokenizedTexts

CACHE_BYTES = 16 << 20

_WORDS_PER_CALL = 300
_PUNCTUATION = ".,"
_IS_LETTER = np.array([chr(byte) in ascii_letters for byte in range(256)])
# A rare word used as a delimiter when encoding multiple words in one call.
_BOUNDARY_MARKER = "^"


class TextEncoder:
    """Caching encoder whose ids match ``Tokenizer.encode`` without special tokens, truncation or padding."""

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._border = np.frombuffer(self._encode_text(_BOUNDARY_MARKER), id_type)
        self._goes_by_word = len(self._border) == 1 and self._is_wordwise()
        self._folds_case, self._splits_marks = (
            self._is_caseless(),
            self._cuts_before_marks(),
        )
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in self._tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def encode(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all documents and the token count of each."""
        if not self._goes_by_word:
            return from_binary(
                pa.array(map(self._encode_text, documents.to_pylist()), pa.binary()),
                self._id_type,
            )
        documents = documents.cast(pa.string())
        word_lists = pc.ascii_split_whitespace(
            _space_punctuation(documents) if self._splits_marks else documents
        )
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary
        if self._folds_case:
            distinct_words = pc.if_else(
                pc.ascii_is_alpha(distinct_words),
                pc.ascii_lower(distinct_words),
                distinct_words,
            )
        ids, n_ids = from_binary(
            self._ids_of(distinct_words).take(words.indices), self._id_type
        )
        return ids, np.diff(
            lengths_to_offsets(n_ids)[
                lengths_to_offsets(word_lists.value_lengths().to_numpy())
            ]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget_later_half()
        cache_idx = self._places_of(words)
        is_miss = cache_idx < 0
        uncached_words = words.filter(is_miss).dictionary_encode()
        cache_idx[is_miss] = len(self._words) + uncached_words.indices.to_numpy()
        self._learn(uncached_words.dictionary)
        return self._ids.take(cache_idx)

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. Hash lookups are verified by string comparison."""
        if not len(self._words):
            return np.full(len(words), -1)
        cache_idx = self._places.take(
            np.searchsorted(self._hashes, _hashes(words)), mode="clip"
        )
        return np.where(
            pc.equal(self._words.take(cache_idx), words).to_numpy(zero_copy_only=False),
            cache_idx,
            -1,
        )

    def _learn(self, new: pa.Array) -> None:
        order = pc.array_sort_indices(pc.utf8_is_alpha(new)).to_numpy()
        encoded = map(
            self._encode_words,
            batched(new.take(order).to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
        )
        new_ids = (
            pa.chunked_array(encoded, pa.binary())
            .take(np.argsort(order))
            .combine_chunks()
        )
        hash_order = np.argsort(hashes := _hashes(new))
        insert_idx = np.searchsorted(self._hashes, hashes[hash_order])
        self._hashes = np.insert(self._hashes, insert_idx, hashes[hash_order])
        self._places = np.insert(
            self._places, insert_idx, len(self._words) + hash_order
        )
        self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays(
            [self._ids, new_ids]
        )

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache. Frequent words tend to be seen early, so most are in the older half."""
        n_retained = len(self._words) // 2
        keep_mask = self._places < n_retained
        self._hashes, self._places = self._hashes[keep_mask], self._places[keep_mask]
        self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]

    def _encode_text(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self._id_type).tobytes()

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        """Encode all words in one call where possible, splitting the ids at end-of-word tokens or boundary markers."""
        if all(map(str.isalpha, words)) and self._ends_word.any():
            ids = np.frombuffer(self._encode_text(" ".join(words)), self._id_type)
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return to_binary(ids, np.diff(word_ends, prepend=-1))
        ids = np.frombuffer(
            self._encode_text(f" {_BOUNDARY_MARKER} ".join(words)), self._id_type
        )
        if len(boundaries := np.flatnonzero(ids == self._border)) == len(words) - 1:
            return to_binary(
                ids[ids != self._border],
                np.diff(boundaries, prepend=-1, append=len(ids)) - 1,
            )
        return pa.array(map(self._encode_text, words), pa.binary())

    def _is_wordwise(self) -> bool:
        """Return whether all ASCII whitespace, including leading whitespace, acts only as a word separator."""
        words = "So", "it's", "1.5", "(x)", "é"
        per_word_ids = b"".join(map(self._encode_text, words))
        return all(content.split() == [content] for content in self._added) and all(
            self._encode_text(prefix + sep.join(words)) == per_word_ids
            for sep in (*" \t\n\v\f\r", "  ")
            for prefix in ("", sep)
        )

    def _is_caseless(self) -> bool:
        normalizer = self._tokenizer.normalizer
        lowercases = (
            normalizer is not None
            and normalizer.normalize_str(ascii_letters) == ascii_letters.lower()
        )
        return lowercases and not any(map(str.isalpha, self._added))

    def _cuts_before_marks(self) -> bool:
        """Return whether a full stop or comma is always tokenized separately from a preceding letter."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or set(_PUNCTUATION) & set("".join(self._added)):
            return False
        return all(
            len(pre_tokenizer.pre_tokenize_str(letter + punct)) == 2
            for letter in ascii_letters
            for punct in _PUNCTUATION
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str, id_type: np.dtype) -> TextEncoder:
    """Return the per-process encoder, so that tasks reuse the word cache populated by earlier tasks."""
    return TextEncoder(definition, id_type)


def _hashes(words: pa.Array) -> np.ndarray:
    data, lengths = from_binary(words)
    # Pad by one byte so that a trailing empty word has a valid start offset.
    return TokenizedTexts(
        np.pad(data, (0, 1)),
        lengths_to_offsets(lengths)[:-1],
        lengths,
        np.ones_like(lengths),
    ).hashes()


def _space_punctuation(documents: pa.Array) -> pa.Array:
    """Insert a space before each full stop or comma that follows a letter and precedes whitespace."""
    data, lengths = from_binary(documents)
    punct_idx = 1 + np.flatnonzero(
        np.logical_or.reduce([data[1:-1] == ord(punct) for punct in _PUNCTUATION])
    )
    punct_idx = punct_idx[
        _IS_LETTER[data[punct_idx - 1]] & ~IS_NON_WHITESPACE[data[punct_idx + 1]]
    ]
    n_inserted = np.diff(np.searchsorted(punct_idx, lengths_to_offsets(lengths)))
    return to_binary(np.insert(data, punct_idx, ord(" ")), lengths + n_inserted).view(
        pa.string()
    )
