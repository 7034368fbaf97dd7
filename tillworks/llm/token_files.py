"""Store token ids as compressed byte or bit planes, with random access to any document.

A dataset is a directory containing:

* ``tokens-NNNNN.bin``: the token ids for one ``doc_id`` range, in ascending ``doc_id`` order;
* ``documents``: Parquet with the ``file``, ``offset`` and ``n_tokens`` of each ``doc_id``;
* ``files``: Parquet with the global token offset (``ids_before``) of each ``file``, written last.

A binary file consists of a sequence of chunks, the chunk index and a trailer. A chunk holds a fixed
number of ids (fewer at the end of the file), transposed into planes: the least significant byte or
bit of every id, then the next, and so on. Each plane is one Zstandard frame. The index stores the
start offset of every frame and the end offset of the last as uint64. All numbers are little-endian.
"""

import struct
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.llm import storage
from tillworks.llm.ranges import range_partition_id
from tillworks.llm.rows import select_keyed_text, join_lookup
from tillworks.llm.tasks import (
    Batches,
    Columns,
    batch_rows_by_size,
    get_or_build_cached,
    map_batches,
    slice_text_batches,
)
from tillworks.llm.tokens import ID_TYPE, Encoder, broadcast_tokenizer
from tillworks.session import get_shuffle_partitions
from tillworks.sources.files import qualify_path

# Trailer fields: total id count, ids per chunk, bits per plane, planes per chunk, file signature.
_TRAILER = struct.Struct("<QIHH8s")
_SIGNATURE = b"TOKPLAN1"
_OFFSET_TYPE = np.dtype("<u8")

_INDEX_SCHEMA = "doc_id long, file int, offset long, n_tokens long"
_FILES_SCHEMA = "file int, ids_before long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_READ = 1 << 20


class ChunkLayout(NamedTuple):
    """Defines how a file's token ids are split into chunks, and each chunk into planes."""

    chunk_ids: int
    plane_bits: int
    planes: int

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        byte_planes = np.ascontiguousarray(
            ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        )
        if self.plane_bits == 8:
            return [plane.tobytes() for plane in byte_planes[: self.planes]]
        return [
            np.packbits(byte_planes[bit // 8] & 1 << bit % 8).tobytes()
            for bit in range(self.planes)
        ]

    def from_planes(self, planes: list[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, ID_TYPE)
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=count)
            ids |= values.astype(ID_TYPE) << plane_index * self.plane_bits
        return ids


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
    files: int | None = None,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write them to the new directory ``path``.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. At most ``files`` binary files are
    written, by default one per shuffle partition. Null or empty text is encoded as just ``end_id``.
    Rows with a null ``doc_id`` sort first, and rows with the same ``doc_id`` are all written
    consecutively.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError(
            "Planes are 1 or 8 bits wide, and a chunk holds at least one id."
        )
    spark = docs.sparkSession
    folder = storage.create_output_dir(spark, path)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    files = files or get_shuffle_partitions(spark)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        slices = slice_text_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        encoder = get_or_build_cached(Encoder, tokenizer.value)
        num_planes = -(-max(encoder.largest_id, end_id, 1).bit_length() // plane_bits)
        with storage.create(_file_path(folder, first_batch["file"][0].as_py())) as file:
            writer = _TokenFileWriter(
                file, ChunkLayout(chunk_ids, plane_bits, num_planes)
            )
            for batch in chain([first_batch], slices):
                ids = encoder.encode(batch["text"], end_id)
                yield {
                    "doc_id": batch["doc_id"],
                    "file": batch["file"],
                    "offset": writer.append(ids.values) + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                }
            writer.finish()

    sorted_df = (
        select_keyed_text(docs)
        .withColumn("file", range_partition_id(docs, files, F.col("text_hash")))
        .repartitionById(files, "file")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    map_batches(sorted_df, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/documents"
    )
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/documents")
    token_counts_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    ids_before = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
    token_counts_df.select("file", ids_before.alias("ids_before")).write.parquet(
        f"{folder}/files"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (uint32).
    """
    folder = qualify_path(spark, path)

    def read_documents(batches: Batches) -> Iterator[dict]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_number, file_entries in groupby(entries, itemgetter("file")):
            with storage.open_file(_file_path(folder, file_number)) as file:
                reader = TokenFileReader(file)
                for entry in file_entries:
                    yield entry | {
                        "ids": reader.read(entry["offset"], entry["n_tokens"]).tobytes()
                    }

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/documents")
    partitioned_df = (
        join_lookup(
            index_df,
            spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files"),
            "file",
            "inner",
        )
        .withColumn("start", F.col("ids_before") + F.col("offset"))
        .repartition(
            get_shuffle_partitions(spark),
            "file",
            F.floor(F.col("offset") / _IDS_PER_READ),
        )
        .sortWithinPartitions("file", "offset")
    )
    return map_batches(
        partitioned_df,
        lambda batches: batch_rows_by_size(read_documents(batches), "ids"),
        _DOCUMENTS_SCHEMA,
    )


class TokenFileReader:
    """Reads any range of token ids from a binary file, decompressing only the required chunks."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(_SIGNATURE):
            raise ValueError("This is not a complete token file.")
        self.n_ids, *layout, _ = _TRAILER.unpack(trailer)
        self.layout = ChunkLayout(*layout)
        num_frames = -(-self.n_ids // self.layout.chunk_ids) * self.layout.planes
        index_size = (num_frames + 1) * _OFFSET_TYPE.itemsize
        self._index = np.frombuffer(
            file.read_at(index_size, index_end - index_size), _OFFSET_TYPE
        )
        self._file = file
        self._zstd = zstandard.ZstdDecompressor()
        self._latest: dict[int, np.ndarray] = {}

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids from position ``start``. The range must be non-empty and in bounds."""
        chunk_size = self.layout.chunk_ids
        stop = start + count
        if not 0 <= start < stop <= self.n_ids:
            raise IndexError(
                f"A file of {self.n_ids} ids has no stretch from {start} to {stop}."
            )
        parts = [
            self._chunk(chunk_start // chunk_size)[
                max(start - chunk_start, 0) : stop - chunk_start
            ]
            for chunk_start in range(start - start % chunk_size, stop, chunk_size)
        ]
        return np.concatenate(parts)

    def _chunk(self, chunk_number: int) -> np.ndarray:
        if chunk_number not in self._latest:
            chunk_size, _, num_planes = self.layout
            offsets = self._index[
                chunk_number * num_planes : (chunk_number + 1) * num_planes + 1
            ]
            frame_bounds = (offsets - offsets[0]).tolist()
            frames = self._file.read_at(frame_bounds[-1], int(offsets[0]))
            planes = [
                self._zstd.decompress(frames[start:stop])
                for start, stop in zip(frame_bounds, frame_bounds[1:])
            ]
            count = min(chunk_size, self.n_ids - chunk_number * chunk_size)
            self._latest = {chunk_number: self.layout.from_planes(planes, count)}
        return self._latest[chunk_number]


class _TokenFileWriter:
    def __init__(self, file: pa.NativeFile, layout: ChunkLayout):
        self._file, self._layout = file, layout
        self._zstd = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._waiting = np.empty(0, ID_TYPE)
        self._index = [0]
        self._n_ids = 0

    def append(self, ids: np.ndarray) -> int:
        """Append ``ids`` and return their starting token offset in the file."""
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()
        self._n_ids += len(ids)
        return self._n_ids - len(ids)

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        self._file.write(np.array(self._index, _OFFSET_TYPE).tobytes())
        self._file.write(_TRAILER.pack(self._n_ids, *self._layout, _SIGNATURE))

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            self._index.append(
                self._index[-1] + self._file.write(self._zstd.compress(plane))
            )


def _file_path(folder: str, file_number: int) -> str:
    return f"{folder}/tokens-{file_number:05d}.bin"
