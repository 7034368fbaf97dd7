"""Detect credentials and distinguish live secrets from copied examples by ownership.

A value shared by many unrelated owners comes from a tutorial or a test suite. A high-entropy value
with a single owner is probably real, no matter how many of that owner's repositories contain it.
Everything runs in the JVM; only hashes of the values are stored or shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.llm.expressions import split_at_matches, bind_once, match_end_offsets
from tillworks.llm.rows import join_lookup, text_or_empty
from tillworks.operators.frames import make_struct
from tillworks.workspace import spill


class SecretRule(NamedTuple):
    """A detection rule: the prefix regex ``lead`` followed by the regex ``value``.

    The value must have at least ``min_length`` characters. The reported span covers the whole match
    if ``spans_lead`` is set, and only the value otherwise. In both cases, the length check, hashing
    and classification apply only to the value.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    spans_lead: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=12,
        spans_lead=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# The base rules plus tokens with the published GitHub, GitLab, Slack, Stripe and Google prefixes,
# JSON Web Tokens, passwords in URLs, and PEM private key bodies.
RULES = (
    *BASE_RULES,
    SecretRule(
        "vendor", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}"
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url", r"[^\s/@]++(?=@)", lead=r"://[^\s/@:]++:", min_length=6),
    SecretRule(
        "private_key",
        r"[A-Za-z0-9+/=\s]+[A-Za-z0-9+/=]",
        lead=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+",
        min_length=40,
    ),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|xxxxxx|12345678"
)
_MIN_BITS_PER_CHARACTER = 3.0


def scan_secrets(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    min_example_repos: int = 5,
    min_example_owners: int = 3,
    rules: tuple[SecretRule, ...] = RULES,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row, with secrets sorted by start, then rule order.

    Each rule finds its leftmost non-overlapping matches; matches from different rules may overlap.
    Each secret has ``kind``, ``start`` and ``end`` (code points, end exclusive), the ``sha256`` of
    its value, the counts of distinct ``repositories`` and ``owners`` for that value across
    ``docs``, and a ``verdict``, which is the first of these that applies:

    * ``example``: the counts reach both ``min_example_repos`` and ``min_example_owners``;
    * ``placeholder``: the value has low entropy or matches a known placeholder pattern;
    * ``shared``: the value has multiple owners;
    * ``live``: the value has a single owner.

    Null repositories count as one repository, and null owners as one owner. Null or empty text has
    no secrets. Duplicate rows are all returned but do not increase the counts.
    """
    scanned_df = spill(
        docs.select(
            F.monotonically_increasing_id(),
            "doc_id",
            text_or_empty(repository),
            text_or_empty(owner),
            F.concat(
                *(_find_candidates(rule, rank) for rank, rule in enumerate(rules))
            ),
        ).toDF("row", "doc_id", "repository", "owner", "candidates")
    )
    candidates_df = scanned_df.select(
        "row", "doc_id", "repository", "owner", F.inline("candidates")
    )
    multi_repo_df = spill(
        candidates_df.groupBy("sha256")
        .agg(
            F.count_distinct("owner", "repository").alias("repositories"),
            F.count_distinct("owner").alias("owners"),
        )
        .filter("repositories > 1")
    )
    repo_count = F.col("repositories")
    owner_count = F.col("owners")
    verdict = (
        F.when(
            (repo_count >= min_example_repos) & (owner_count >= min_example_owners),
            "example",
        )
        .when(~F.col("looks_random"), "placeholder")
        .when(owner_count > 1, "shared")
        .otherwise("live")
        .alias("verdict")
    )
    secret = F.struct(
        "kind", "start", "end", "sha256", repo_count, owner_count, verdict
    )
    sorted_secrets = F.array_sort(
        F.collect_list(F.struct("start", "rank", secret.alias("secret")))
    )
    secrets_df = (
        join_lookup(candidates_df, multi_repo_df, "sha256", "left")
        .fillna(1, ["repositories", "owners"])
        .groupBy("row", "doc_id")
        .agg(sorted_secrets["secret"].alias("secrets"))
        .drop("row")
    )
    return secrets_df.union(
        scanned_df.filter(F.size("candidates") == 0).select("doc_id", F.array())
    )


def _find_candidates(rule: SecretRule, rank: int) -> Column:
    def extract_span(match: Column, end: Column) -> Column:
        value = F.regexp_replace(match, f"^{rule.lead}", "")
        start = end - F.length(match if rule.spans_lead else value)
        return make_struct(value=value, start=start, end=end)

    def build_candidate(span: Column) -> Column:
        value = span["value"]
        return make_struct(
            kind=rule.kind,
            rank=rank,
            start=span["start"],
            end=span["end"],
            sha256=F.sha2(value, 256),
            looks_random=(_entropy(value) >= _MIN_BITS_PER_CHARACTER)
            & ~value.rlike(_PLACEHOLDER_PATTERN),
        )

    spans = bind_once(
        split_at_matches(text_or_empty(), rule.lead + rule.value),
        lambda parts: F.zip_with(
            parts["matches"],
            match_end_offsets(parts["gaps"], parts["matches"]),
            extract_span,
        ),
    )
    valid_spans = F.filter(
        spans, lambda span: F.length(span["value"]) >= rule.min_length
    )
    return F.transform(valid_spans, build_candidate)


def _entropy(value: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
