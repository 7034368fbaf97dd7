"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.schemas import MISSING_ID

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted_column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive ``withColumn`` expression into a filter."""
    return F.explode(F.array(expression))


def is_known_id(identifier: ColumnOrName) -> Column:
    """Check that a customer or product id is neither null nor the ``MISSING_ID`` sentinel."""
    return as_column(identifier) != MISSING_ID


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null. Extracts use NaN for missing values, but Spark sorts it highest."""
    number = as_column(number)
    return F.when(~F.isnan(number), number)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator) * 100.0, as_column(denominator))
