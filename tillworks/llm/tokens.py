"""Tokenize text inside Spark tasks using the ``tokenizers`` library."""

import os
from itertools import chain, compress, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillworks.llm.words import RaggedArray, lengths_to_offsets, encode_chunks

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 24
_WORDS_PER_CALL = 128
_SEPARATOR = "^"
_WHITESPACE_PROBE = " It's 42,\tor\n\nso:  they\x0bsay\x0c.\r\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Encodes text like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Tokenizers that use an end-of-word suffix and discard whitespace encode each word independently.
    For these tokenizers, each word is encoded once and then looked up in a bounded cache.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[str, bytes] = {}
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._separator = self._ids(_SEPARATOR)
        self._by_word = (
            bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
            and len(self._separator) == 1
            and self._ids(_WHITESPACE_PROBE)
            == sum(map(self._ids, _WHITESPACE_PROBE.split()), [])
        )

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, with ``end_id`` appended to each."""
        if self._by_word:
            ids = encode_chunks(texts, self._look_up)
        else:
            ids = self._encode_each(texts.to_pylist())
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        sequences = [self._ids(text) for text in texts]
        lengths = [len(sequence) for sequence in sequences]
        return RaggedArray(
            np.fromiter(chain.from_iterable(sequences), ID_TYPE),
            lengths_to_offsets(lengths),
        )

    def _look_up(self, distinct_words: pa.Array) -> RaggedArray:
        cached = map(self._cache.get, distinct_words.to_numpy(zero_copy_only=False))
        packed = pa.array(list(cached), pa.large_binary())
        cache_misses = distinct_words.filter(packed.is_null())
        words = cache_misses.to_numpy(zero_copy_only=False).tolist()
        encoded = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoded += self._encode_words(words[start : start + _WORDS_PER_CALL])
        is_cacheable = (
            pc.binary_length(cache_misses).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        remaining_capacity = _CACHED_WORDS - len(self._cache)
        self._cache.update(
            islice(compress(zip(words, encoded), is_cacheable), remaining_capacity)
        )

        packed = pc.replace_with_mask(
            packed, packed.is_null(), pa.array(encoded, packed.type)
        )
        offsets = lengths_to_offsets(
            pc.binary_length(packed).to_numpy() // ID_TYPE.itemsize
        )
        return RaggedArray(
            np.frombuffer(packed.buffers()[-1], ID_TYPE, offsets[-1]), offsets
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode ``words`` in a single tokenizer call, which is much cheaper than one per word.

        Falls back to one call per word if any word contains the separator token.
        """
        ids = np.array(self._ids(f" {_SEPARATOR} ".join(words)), ID_TYPE)
        stops = (np.flatnonzero(ids == self._separator) * ID_TYPE.itemsize).tolist()
        if len(stops) != len(words) - 1:
            return [np.array(self._ids(word), ID_TYPE).tobytes() for word in words]
        packed = ids.tobytes()
        starts = [0, *(stop + ID_TYPE.itemsize for stop in stops)]
        return [packed[start:stop] for start, stop in zip(starts, [*stops, None])]
