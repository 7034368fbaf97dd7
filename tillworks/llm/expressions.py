"""Column expressions shared by the operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Uses a Hillis-Steele scan, since appending one sum at a time would be quadratic.
    """

    def add_shifted(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array)).cast("int"))
        return F.aggregate(steps, array, add_shifted)

    return bind_once(numbers, scan)


def split_at_matches(text: Column, pattern: str) -> Column:
    """Return a struct of the n ``matches`` of ``pattern`` and the n + 1 ``gaps`` around them."""

    def with_gaps(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern)).otherwise(
            F.array(text)
        )
        return F.struct(matches.alias("matches"), gaps.alias("gaps"))

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def match_end_offsets(gaps: Column, matches: Column) -> Column:
    """Return each match's end offset in code points, given alternating gaps and matches."""
    lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    return F.slice(prefix_sums(lengths), 1, F.size(matches))


def unpack_row(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the original columns from the ``row`` struct, adding or overwriting ``new_cols``."""
    row_cols = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    columns = {
        name.lower() if name.lower() in new_cols else name: row_cols[name]
        for name in row_cols
    } | new_cols
    return df.select(*(column.alias(name) for name, column in columns.items()))
