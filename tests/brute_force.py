"""Pure Python reference implementations for results that have no reference SQL query."""

import csv
import io
import re
from collections import Counter
from decimal import Decimal

MISSING_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}


def compute_pagerank(weights: Counter, iterations: int = 20) -> dict[int, float]:
    """Compute PageRank scores from edge weights keyed by (source, target)."""
    nodes = {node for edge in weights for node in edge}
    out_weight = Counter()
    for (source, _), weight in weights.items():
        out_weight[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weight[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weight[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def parse_csv(content: str) -> tuple[list[str], list[dict], list[int]]:
    """Return the header, records as dicts, and 1-based numbers of rows with too many fields."""
    reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header, *rows = [row for row in reader if row] or [[]]
    records = [
        {
            name: value
            for index, (name, value) in enumerate(zip(header, row))
            if value not in MISSING_TOKENS and header.index(name) == index
        }
        for row in rows
        if len(row) <= len(header)
    ]
    bad_row_numbers = [
        number for number, row in enumerate(rows, start=1) if len(row) > len(header)
    ]
    return header, records, bad_row_numbers


def convert_field(text: str | None, data_type: str):
    """Cast a field to the given Spark type, returning ``None`` if it is null or invalid."""
    if text is None or data_type == "string":
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    number = Decimal(text)
    if data_type == "double":
        return float(number)
    return int(number) if number == int(number) and -(2**63) <= number < 2**63 else None


def infer_type(values: list[str]) -> str:
    """Return the first type compatible with all of a column's non-null values."""
    if not values:
        return "empty"
    if all(
        "." not in value and convert_field(value, "bigint") is not None
        for value in values
    ):
        return "bigint"
    candidates = (
        t
        for t in ("double", "boolean")
        if all(convert_field(v, t) is not None for v in values)
    )
    return next(candidates, "string")
