"""Tests for format-preserving pseudonymization. All numbers, dates and addresses are synthetic."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_jvm_only_plan,
    make_edge_case_rows,
    create_documents_df,
    sample,
)
from tests.support import assert_rows_equal, data_dir, create_df
from tillworks.llm import queries
from tillworks.llm.feistel import FeistelCipher
from tillworks.llm.pseudonyms import pseudonymize


def passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def passes_mod_97(text: str) -> bool:
    symbols = (text[4:] + text[:4]).replace(" ", "")
    return int("".join(str(int(symbol, 36)) for symbol in symbols)) % 97 == 1


VALID_PII_CASES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "5500-0000-0000-0004", passes_luhn),
    ("card", "3782 822463 10005", passes_luhn),
    ("iban", "DE89370400440532013000", passes_mod_97),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_mod_97),
    (
        "ssn",
        "899-45-6789",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").match,
    ),
    ("phone", "+1 (202) 555-0143", lambda text: text.startswith("+1 (")),
    ("phone", "+44 20 7946 0958", lambda text: text.startswith("+44 ")),
    ("ipv4", "192.0.2.55", lambda text: max(map(int, text.split("."))) <= 255),
    ("date", "1984-02-29", date.fromisoformat),
    ("date", "29.02.1984", lambda text: datetime.strptime(text, "%d.%m.%Y")),
    ("date", "02/29/1984", lambda text: datetime.strptime(text, "%m/%d/%Y")),
]
INVALID_PII_TEXT = (
    "4111111111111112, DE88370400440532013000, 666-45-6789, 123-00-6789, 256.1.1.1, 01.2.3.4, "
    "1.2.3.4.5, 2023-02-29, 0001-01-01, 13/13/2020, x4111111111111111, 0.4111111111111111, @a.b"
)


def collect_pseudonymized(spark, texts, key="one key", **options) -> list:
    docs = create_df(spark, "doc_id long, text string", enumerate(texts))
    return sorted(pseudonymize(docs, key, **options).collect())


def test_feistel_cipher_is_invertible_permutation(spark):
    encryptor = FeistelCipher(F.lit("k"))
    decryptor = FeistelCipher(F.lit("k"), inverse=True)
    rows = (
        spark.range(1_000)
        .select(F.format_string("%03d", "id").alias("plain"))
        .withColumn("hidden", encryptor.numeral("t", F.col("plain")))
        .withColumn("back", decryptor.numeral("t", F.col("hidden")))
        .collect()
    )
    assert sorted(row.hidden for row in rows) == [row.plain for row in rows]
    assert all(row.back == row.plain for row in rows)
    assert sum(row.hidden == row.plain for row in rows) < 10


def test_pseudonyms_preserve_format_and_validity(spark):
    rows = collect_pseudonymized(
        spark, [f"😀 see {value}." for _, value, _ in VALID_PII_CASES]
    )
    for row, (kind, value, is_valid) in zip(rows, VALID_PII_CASES, strict=True):
        assert row.pseudonyms == [(kind, 6, 6 + len(value))]
        pseudonym = row.text.removeprefix("😀 see ").removesuffix(".")
        assert pseudonym != value and is_valid(pseudonym)
        assert re.sub(r"\d", "0", pseudonym) == re.sub(r"\d", "0", value)


def test_detects_pii_adjacent_to_words_or_numbers(spark):
    cases = [
        ("IBAN ", "BE68 5390 0754 7034", " BIC GEBABEBB"),
        ("", "AT61 1904 3002 3457 3201", " 2024"),
        ("", "ES91 2100 0418 4502 0005 1332", " EUR"),
        ("", "PL61 1090 1014 0000 0712 1981 2874", " 50 PLN"),
        ("since 2024 ", "5500-0000-0000-0004", " 0129"),
    ]
    standalone = [
        row.text
        for row in collect_pseudonymized(spark, [value for _, value, _ in cases])
    ]
    in_context = collect_pseudonymized(spark, map("".join, cases))
    for (prefix, value, suffix), pseudonym, row in zip(
        cases, standalone, in_context, strict=True
    ):
        assert pseudonym != value and row.text == prefix + pseudonym + suffix


def test_invalid_pii_is_unchanged(spark):
    assert collect_pseudonymized(spark, [INVALID_PII_TEXT]) == [
        (0, INVALID_PII_TEXT, [])
    ]


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "February 29, 1984": "%B %d, %Y",
        "29/2/1984": "%d/%m/%Y",
    }
    texts = [
        *("4111111111111111", "4111 1111 1111 1111"),
        *("+12025550143", "202.555.0143"),
        *("Ann.Lee7@mail.example", "ann.lee7@mail.example"),
        *date_formats,
    ]
    pseudonyms = [row.text for row in collect_pseudonymized(spark, texts)]
    assert pseudonyms[0] == pseudonyms[1].replace(" ", "")
    assert pseudonyms[2] == "+1" + pseudonyms[3].replace(".", "")
    assert pseudonyms[4] == pseudonyms[5] != texts[5] and re.fullmatch(
        r"\w{3}\.\w{4}@mail\.example", pseudonyms[4]
    )
    assert len(set(map(datetime.strptime, pseudonyms[6:], date_formats.values()))) == 1
    assert not set(pseudonyms) & {
        row.text for row in collect_pseudonymized(spark, texts, key="another key")
    }


def test_adjacent_values_round_trip_with_same_key(spark):
    values = [value for _, value, _ in VALID_PII_CASES] + [
        f"{'ab.c' * 9}@x.example",
        "2020-01-31T10:00",
    ]
    text = " ".join(values * 100)
    (pseudonymized_row,) = collect_pseudonymized(spark, [text])
    assert len(pseudonymized_row.pseudonyms) == len(values) * 100
    assert (
        collect_pseudonymized(spark, [pseudonymized_row.text], restore=True)[0].text
        == text
    )


def test_fuzzed_text_changes_only_within_reported_spans(spark):
    rng = random.Random(1)
    parts = [
        *"0123456789" * 3,
        *"..--  +(",
        ") ",
        "19",
        "555",
        "DE",
        "a@b.c",
        " May ",
        "/",
    ]
    texts = ["".join(rng.choices(parts, k=2_000)) for _ in range(60)]
    rows = collect_pseudonymized(spark, texts)
    assert len({span.kind for row in rows for span in row.pseudonyms}) >= 3
    for row, text in zip(rows, texts):
        offsets = [0, *(offset for span in row.pseudonyms for offset in span[1:]), None]
        unchanged_segments = (
            re.escape(row.text[a:b]) for a, b in zip(offsets[::2], offsets[1::2])
        )
        assert re.fullmatch(".+?".join(unchanged_segments), text)


def test_accepts_scalar_subquery_key_and_rejects_missing_key(spark):
    key_df = create_df(spark, "secret string", [("one key",)])
    assert collect_pseudonymized(
        spark, ["192.0.2.55"], key_df.scalar()
    ) == collect_pseudonymized(spark, ["192.0.2.55"])
    with pytest.raises(Exception, match="key is missing"):
        collect_pseudonymized(spark, ["192.0.2.55"], key_df.limit(0).scalar())


def test_rows_without_pii_are_unchanged(spark):
    docs = create_documents_df(
        spark, [*make_edge_case_rows(), (20, "1" * 50_000), (21, "a." * 50_000)]
    )
    assert_rows_equal(pseudonymize(docs, "k").drop("pseudonyms"), docs)


def test_replaces_all_sample_emails_phone_numbers_and_ips(spark):
    result_df = queries.pseudonymized_documents(spark, data_dir("sf0.001"))
    assert_jvm_only_plan(result_df)
    output_texts = {row.doc_id: row.text for row in result_df.collect()}
    pii_pattern = re.compile(
        r"\S+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    matches = [
        (doc, value) for doc in sample(spark) for value in pii_pattern.findall(doc.text)
    ]
    assert matches and not any(
        value in output_texts[doc.doc_id] for doc, value in matches
    )
    assert all(len(output_texts[doc.doc_id]) == len(doc.text) for doc in sample(spark))
