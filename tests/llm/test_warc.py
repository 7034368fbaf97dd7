"""WARC round-trip tests. All pages and the records embedded in them are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, sample
from tests.support import assert_rows_equal, data_dir, create_df
from tillworks.llm import queries, rows, warc_records
from tillworks.llm.warc import read_warc, write_warc

SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def encode_record(page_id: int, payload: bytes) -> bytes:
    return warc_records.encode(
        page_id, "http://a.example/", payload, None, "2025-01-01T00:00:00Z"
    )


EMBEDDED_RECORDS = b"".join(encode_record(900 + n, b"not a page") for n in range(12))
PAGES = [
    *((100 + n, f"http://a.example/{n}", generate_text(n % 25, 40)) for n in range(40)),
    (1, None, None),
    (2, "http://a.example/é \r\nWARC-Type: revisit", ""),
    (3, "http://a.example/quotes", EMBEDDED_RECORDS.decode()),
    # The last embedded record ends at the same offset as the enclosing record.
    (4, "http://a.example/aligned", EMBEDDED_RECORDS.decode().removesuffix("\r\n\r\n")),
    (5, "http://a.example/" + "u" * 600_000, "WARC/1.1\r\n" * 2_000),
    (6, "http://a.example/long", generate_text(6, 20_000)),
    *[(7, "http://a.example/twice", "😀")] * 2,
    (None, "http://a.example/no-id", "😀"),
    (None, "http://a.example/no-id", "alone"),
]


def compute_expected_summaries(pages, revisit_from_bytes: int = 0) -> list[tuple]:
    result = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            i
            for i, _, other_html in pages
            if (other_html or "") == (html or "") and i is not None
        ]
        original_id = min(matching_ids, default=None)
        is_revisit = original_id != page_id and len(payload) >= revisit_from_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        result.append((page_id, len(payload), digest, *type_and_reference))
    return result


def create_pages_df(spark):
    pages = create_df(
        spark, "page_id long, url string, html string", PAGES
    ).repartition(2)
    return pages.withColumns(
        {name: F.lit(0) for name in ("text", "sha256", "original")}
    )


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 700), (True, 1_500), (True, 10**7)]
)
def test_pages_round_trip_for_any_split_size(spark, tmp_path, compress, split_bytes):
    folder = str(tmp_path / "a folder")
    assert write_warc(create_pages_df(spark), folder, compress=compress) == len(PAGES)
    records = read_warc(spark, folder, split_bytes).collect()
    assert_rows_equal(
        [[row[name] for name in SUMMARY_COLUMNS] for row in records],
        compute_expected_summaries(PAGES),
    )
    payloads = {
        row.payload.decode() for row in records if row.record_type == "response"
    }
    assert payloads == {html or "" for _, _, html in PAGES}
    urls = {row.page_id: row.url for row in records}
    assert urls[1] == "about:blank"
    assert urls[2] == "http://a.example/%C3%A9%20%0D%0AWARC-Type:%20revisit"


def test_small_payloads_are_not_deduplicated_and_output_is_valid_gzip(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    write_warc(create_pages_df(spark), str(tmp_path), revisit_from_bytes=5)
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select(*SUMMARY_COLUMNS),
        compute_expected_summaries(PAGES, 5),
    )
    for archive in tmp_path.iterdir():
        assert gzip.decompress(archive.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_gzip_members_embedded_in_payload_are_not_parsed_as_records(spark, tmp_path):
    payload = b"".join(
        gzip.compress(encode_record(900 + n, b"inner")) for n in range(9)
    )
    members = [
        gzip.compress(encode_record(n, payload), compresslevel=0) for n in range(3)
    ]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    records_df = read_warc(spark, str(tmp_path), split_bytes=1_000)
    assert_rows_equal(
        records_df.select("page_id", "payload"), [(n, payload) for n in range(3)]
    )


def test_corrupt_record_raises_if_strict_else_skips_rest_of_file(spark, tmp_path):
    valid_records = encode_record(1, b"one") + encode_record(2, b"two")
    # Both files are intentionally corrupt.
    (tmp_path / "cut.warc").write_bytes(
        valid_records + encode_record(3, EMBEDDED_RECORDS)[:-700]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_records)
    with pytest.raises(Exception, match="no complete record at byte"):
        read_warc(spark, str(tmp_path)).collect()
    lenient_df = read_warc(spark, str(tmp_path), split_bytes=2_000, strict=False)
    assert_rows_equal(lenient_df.select("page_id"), [(1,), (2,)])


def test_sample_page_summaries_match_reference(spark):
    actual_df = queries.archived_pages(spark, data_dir("sf0.001"))
    assert_rows_equal(actual_df, compute_expected_summaries(sample(spark, "pages")))
