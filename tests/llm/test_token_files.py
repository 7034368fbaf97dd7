"""Tests that token ids round-trip losslessly through the plane-encoded file format."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    sample,
    get_token_ids,
)
from tests.support import assert_rows_equal, data_dir
from tillworks.llm import queries
from tillworks.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from tillworks.llm.tokens import resolve_tokenizer_path


def write(spark, rows, folder, end_id=1, **options) -> None:
    docs = create_documents_df(spark, rows)
    write_token_files(
        docs,
        str(folder),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        end_id,
        **options,
    )


@pytest.mark.parametrize(
    ("plane_bits", "end_id"), [(8, 1), (1, 1), (8, 2**32 - 1), (1, 70_000)]
)
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, plane_bits, end_id):
    rows = [*make_edge_case_rows(), *((9, generate_text(n, 20)) for n in range(30))]
    folder = tmp_path / "a folder"
    write(spark, rows, folder, end_id, chunk_ids=101, plane_bits=plane_bits, files=5)
    actual = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    assert_rows_equal(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        [(doc_id, [*get_token_ids(text), end_id]) for doc_id, text in rows],
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])


def test_file_stores_compressed_planes_and_is_readable_without_spark(spark, tmp_path):
    text = generate_text(1, 20_000)
    token_ids = np.array([*get_token_ids(text), 1])
    write(spark, [(1, text)], tmp_path, chunk_ids=4_096, files=1)
    file_bytes = (tmp_path / "tokens-00000.bin").read_bytes()
    first_plane = zstandard.ZstdDecompressor().decompressobj().decompress(file_bytes)
    assert list(first_plane) == (token_ids[:4_096] % 256).tolist()
    assert len(file_bytes) < 2 * len(token_ids)
    assert np.array_equal(
        TokenFileReader(pa.BufferReader(file_bytes)).read(4_000, 5_000),
        token_ids[4_000:9_000],
    )
    for start, count in [(len(token_ids) - 1, 2), (-1, 2), (0, 0)]:
        with pytest.raises(IndexError, match="has no stretch"):
            TokenFileReader(pa.BufferReader(file_bytes)).read(start, count)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(file_bytes[:-1]))


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write(spark, [(1, "a")], tmp_path)


def test_sample_token_offsets_and_checksums_match_reference(spark):
    expected, offset = [], 0
    for doc in sorted(sample(spark)):
        token_ids = np.array([*get_token_ids(doc.text), 1], "<u4")
        expected.append((doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(queries.stored_token_ids(spark, data_dir("sf0.001")), expected)
