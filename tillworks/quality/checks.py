"""Column checks. The ``check_*`` functions return violations, so an empty result is a pass.

Checks can also be defined declaratively and evaluated together by ``count_failures``. Nulls pass
every check except ``not_null``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import make_struct
from tillworks.operators.skew import salted_join
from tillworks.quality.census import KeyFrequencies, KeyColumn


@dataclass(frozen=True)
class RowCheck:
    """A row-level check on a single column. Failures are counted per row."""

    column: str
    name: str
    rejects: Callable[[Column], Column]

    def fails(self) -> Column:
        """Return a predicate that matches failing rows."""
        return self.rejects(F.col(self.column))


@dataclass(frozen=True)
class Unique:
    """A uniqueness check. Each duplicated value counts as one failure."""

    column: str
    name: str = "unique"


@dataclass(frozen=True)
class Relationship:
    """A foreign key check against ``field`` (default: ``column``) of table ``parent``.

    Failures are counted per row.
    """

    column: str
    parent: str
    field: str | None = None
    name: str = "relationships"

    @property
    def parent_key(self) -> KeyColumn:
        return self.parent, self.field or self.column


Check = RowCheck | Unique | Relationship


def not_null(column: str) -> RowCheck:
    """Build a check that rejects nulls."""
    return RowCheck(column, "not_null", lambda value: value.isNull())


def accepted_range(
    column: str, low: float | None = None, high: float | None = None
) -> RowCheck:
    """Build a check that values lie within inclusive bounds; ``None`` means unbounded."""
    return RowCheck(
        column, "accepted_range", lambda value: (value < low) | (value > high)
    )


def accepted_values(column: str, *allowed: str) -> RowCheck:
    """Build a check that each value exactly matches one of ``allowed``."""
    return RowCheck(column, "accepted_values", lambda value: ~value.isin(*allowed))


def max_length(column: str, limit: int) -> RowCheck:
    """Build a check that strings have at most ``limit`` Unicode code points."""
    return RowCheck(column, "max_length", lambda value: F.length(value) > limit)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(not_null(column).fails())


def check_range(
    df: DataFrame, column: str, low: float | None = None, high: float | None = None
) -> DataFrame:
    """Return rows where ``column`` lies outside the inclusive bounds."""
    return df.filter(accepted_range(column, low, high).fails())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` with its row count, ``n_records``."""
    return _value_counts(df, column, "value").filter(F.col("n_records") > 1)


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, field: str | None = None
) -> DataFrame:
    """Return child rows whose non-null ``column`` is not in the parent's ``field`` (or ``column``)."""
    parent_keys = parent.select(F.col(field or column).alias(column)).distinct()
    return salted_join(
        child.filter(F.col(column).isNotNull()), parent_keys, column, "left_anti"
    )


def find_missing_parent_keys(
    child: DataFrame, column: str, parent: DataFrame
) -> DataFrame:
    """Return each non-null ``missing_id`` absent from the parent, with its row count, ``n_records``."""
    parent_keys = parent.select(F.col(column).alias("missing_id")).distinct()
    return _value_counts(child, column, "missing_id").join(
        parent_keys, "missing_id", "left_anti"
    )


def get_failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, with ``column_name`` and ``check_name`` prepended."""
    failed_checks = F.array_compact(
        F.array(*(F.when(c.fails(), make_struct(**_check_labels(c))) for c in checks))
    )
    fails_any = reduce(or_, (check.fails() for check in checks))
    return df.filter(fails_any).select(F.inline(failed_checks), "*")


def count_failures(
    df: DataFrame,
    checks: Sequence[Check],
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check: ``column_name``, ``check_name`` and the number of ``failures``."""
    return run_check_suite({**(parents or {}), "": df}, {"": checks}).drop("model")


def run_check_suite(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Count failures per check, as in ``count_failures``, for each ``model`` in ``rules``.

    ``tables`` must contain the models and their parent tables. Each table is scanned once, and all
    checks share one shuffle.
    """
    frequencies = _build_key_frequencies(tables, rules)

    def build_failure_count(table: str, check: Check) -> Column:
        if isinstance(check, RowCheck):
            return frequencies.count_if(table, check.fails())
        row_count = frequencies.rows((table, check.column))
        if isinstance(check, Unique):
            return F.count_if(row_count > 1)
        return _count_orphans(row_count, frequencies.rows(check.parent_key))

    return frequencies.summarize(
        [
            make_struct(
                model=table,
                **_check_labels(check),
                failures=build_failure_count(table, check)
            )
            for table, check in _checks_of_type(rules, Check)
        ]
    )


def audit_relationships(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Report referential integrity in both directions for each ``Relationship`` in ``rules``.

    Takes the same arguments as ``run_check_suite``. ``checked_rows`` counts child rows with a
    non-null key, ``failures`` counts the orphans among them, and ``missing_keys`` counts distinct
    orphaned keys. ``unreferenced_keys`` counts parent keys that no child row references.
    """
    frequencies = _build_key_frequencies(tables, rules)

    def build_audit_struct(table: str, check: Relationship) -> Column:
        child_count = frequencies.rows((table, check.column))
        parent_count = frequencies.rows(check.parent_key)
        return make_struct(
            child_table=table,
            child_column=check.column,
            parent_table=check.parent,
            parent_column=check.parent_key[1],
            checked_rows=F.zeroifnull(F.sum(child_count)),
            failures=_count_orphans(child_count, parent_count),
            missing_keys=F.count_if((child_count > 0) & (parent_count == 0)),
            unreferenced_keys=F.count_if((parent_count > 0) & (child_count == 0)),
        )

    return frequencies.summarize(
        [build_audit_struct(*rule) for rule in _checks_of_type(rules, Relationship)]
    )


def _checks_of_type(
    rules: Mapping[str, Sequence[Check]], check_type
) -> list[tuple[str, Check]]:
    return [
        (table, c)
        for table, checks in rules.items()
        for c in checks
        if isinstance(c, check_type)
    ]


def _build_key_frequencies(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Check]]
) -> KeyFrequencies:
    unique_keys = [
        [(table, check.column)] for table, check in _checks_of_type(rules, Unique)
    ]
    foreign_key_pairs = [
        [(table, c.column), c.parent_key]
        for table, c in _checks_of_type(rules, Relationship)
    ]
    return KeyFrequencies(tables, unique_keys + foreign_key_pairs)


def _count_orphans(child_count: Column, parent_count: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(parent_count == 0, child_count)))


def _value_counts(df: DataFrame, column: str, alias: str) -> DataFrame:
    non_null_df = df.filter(F.col(column).isNotNull())
    return non_null_df.groupBy(F.col(column).alias(alias)).agg(
        F.count("*").alias("n_records")
    )


def _check_labels(check: Check) -> dict[str, str]:
    return {"column_name": check.column, "check_name": check.name}
