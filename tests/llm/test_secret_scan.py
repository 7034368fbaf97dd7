"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_jvm_only_plan,
    make_edge_case_rows,
    create_documents_df,
    sample,
)
from tests.support import assert_rows_equal, data_dir, create_df
from tillworks.llm import queries
from tillworks.llm.secret_scan import BASE_RULES, scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_token(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices("GHJKLMNPQRSTUVWZghjkmnpqrstuvwz", k=length)
    )


def test_base_rule_spans_match_reference_on_fuzzed_and_edge_case_texts(spark):
    parts = [
        *"=: \"'\n-😀é",
        "token",
        "API_KEY",
        "paſſword",
        "toKen=",
        "secret: ",
        "AKIA",
    ]
    parts += ["ABCDEF1", "0123abcd", "0123abcd"]
    rng = random.Random(1)
    rows = [(100 + n, "".join(rng.choices(parts, k=120))) for n in range(300)]
    rows += [*make_edge_case_rows(), (99, "😀 token=0123456789abcdef " * 3_000)]
    results = scan_secrets(
        create_documents_df(spark, rows), F.lit(None), "owner", rules=BASE_RULES
    ).collect()
    assert_rows_equal(
        [(row.doc_id, [secret[:3] for secret in row.secrets]) for row in results],
        [(doc_id, find_reference_spans(text)) for doc_id, text in rows],
    )
    assert {secret.kind for row in results for secret in row.secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_spans_full_match_but_hashes_only_value(spark):
    value = "0123456789abcdef"
    docs = create_documents_df(
        spark, [(1, f'😀 Token" = "{value}", password=too_short')]
    )
    secrets = scan_secrets(docs, "key", "owner").first().secrets
    assert [secret[:3] for secret in secrets] == [("assign", 2, 28), ("hex", 12, 28)]
    assert {secret.sha256 for secret in secrets} == {
        hashlib.sha256(value.encode()).hexdigest()
    }


def test_additional_rules_span_only_secret_value(spark):
    token = random_token(1, 44)
    cases = {
        "vendor": ("use ", f"ghp_{token}", " now"),
        "jwt": ("Bearer ", f"eyJ{token}.eyJ{token}.{token}", ""),
        "url": ("db://ann:", token, "@host.example/x"),
        "private_key": (
            "-----BEGIN RSA PRIVATE KEY-----\n",
            f"{token}\n{token}==",
            "\n-----END",
        ),
    }
    docs = create_documents_df(spark, enumerate(map("".join, cases.values())))
    results = sorted(scan_secrets(docs, "key", "owner").collect())
    assert [[secret[:3] for secret in row.secrets] for row in results] == [
        [(kind, len(prefix), len(prefix + value))]
        for kind, (prefix, value, _) in cases.items()
    ]


def test_verdicts_depend_on_distinct_repository_and_owner_counts(spark):
    locations_by_secret = {
        random_token(1): [(f"repo{n % 7}", f"owner{n % 7 // 2}") for n in range(200)],
        random_token(2): [(f"repo{n}", "owner0") for n in range(9)],
        random_token(3): [("repo", "owner0"), ("repo", "owner1")],
        random_token(4): [(None, None)] * 3,
        "zzzzzzzzzzzzzzzz": [("repo", "owner0")],
        "YOUR_KEY_goes_right_Here": [("repo", "owner0")],
    }
    rows = [
        (doc_id, f"token: {value}", *location)
        for doc_id, (value, locations) in enumerate(locations_by_secret.items())
        for location in locations
    ]
    docs = create_df(
        spark, "doc_id long, text string, repo string, account string", rows
    )
    results = scan_secrets(docs, "repo", "account").collect()
    assert len(results) == len(rows)
    assert sorted({(row.doc_id, *row.secrets[0][4:]) for row in results}) == [
        (0, 7, 4, "example"),
        (1, 9, 1, "live"),
        (2, 2, 2, "shared"),
        (3, 1, 1, "live"),
        (4, 1, 1, "placeholder"),
        (5, 1, 1, "placeholder"),
    ]


def test_sample_finding_counts_and_hashes_match_reference(spark):
    def build_expected_row(doc) -> tuple:
        spans = find_reference_spans(doc.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    result_df = queries.secret_findings(spark, data_dir("sf0.001"))
    assert_jvm_only_plan(result_df)
    assert_rows_equal(
        result_df.select(result_df.columns[:6]), map(build_expected_row, sample(spark))
    )
