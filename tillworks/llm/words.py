"""Tokenize batches of text into words, processing each distinct word only once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return one row of consecutive integers for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return RaggedArray(values, offsets)


def encode_chunks(
    texts: pa.Array, encoder: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Split texts on ASCII whitespace and replace each chunk with its row from ``encoder``."""
    chunks = pc.ascii_split_whitespace(texts)
    encoded = chunks.flatten().dictionary_encode()
    lookup = encoder(encoded.dictionary)
    chunk_ids = encoded.indices.to_numpy()
    indices = runs(lookup.offsets[chunk_ids], lookup.lengths[chunk_ids])
    return RaggedArray(
        lookup.values[indices.values], indices.offsets[chunks.offsets.to_numpy()]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the vocabulary of ``texts``, and each text as indices into that vocabulary.

    A word is a run of letters, marks and digits, NFKD-normalized and lowercased.
    """
    vocabulary = None

    def tokenize_chunks(chunks: pa.Array) -> RaggedArray:
        nonlocal vocabulary
        normalized = pc.utf8_lower(pc.utf8_normalize(chunks, "NFKD"))
        tokens = pc.ascii_split_whitespace(
            pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " ")
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        vocabulary = encoded.dictionary
        word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
        return RaggedArray(
            encoded.indices.to_numpy(), word_offsets[tokens.offsets.to_numpy()]
        )

    words = encode_chunks(texts, tokenize_chunks)
    return vocabulary, words


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is much faster than hashing."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
