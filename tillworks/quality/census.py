"""Count key frequencies across tables with one scan per table and a single shuffle."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import make_struct, explode_structs, union_all

# A (table name, column name) pair.
KeyColumn = tuple[str, str]


class KeyFrequencies:
    """Frequency counts of the non-null values in a set of key columns.

    Key columns that are compared directly or transitively form a ``domain``, and ``seat`` is a
    column's index within its domain. All tables are aggregated to one row per domain and value,
    with a count per key column. As a result, a parent table is scanned once regardless of how many
    child tables it has, no join is needed, and hot keys are partially aggregated before the
    shuffle. ``rows`` and ``count_if`` build column expressions for ``summarize``.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], key_groups: Iterable[Sequence[KeyColumn]]
    ):
        self._tables = tables
        self._conditions: list[tuple[str, Column]] = []
        self._domains: list[list[KeyColumn]] = []
        for keys in key_groups:
            overlapping = [
                domain for domain in self._domains if set(domain) & set(keys)
            ]
            self._domains = [
                domain for domain in self._domains if domain not in overlapping
            ]
            self._domains.append(sorted(set(keys).union(*overlapping)))

    def rows(self, key: KeyColumn) -> Column:
        """Return an expression for the row count of each value of ``key``."""
        domain_id, domain = next(
            item for item in enumerate(self._domains) if key in item[1]
        )
        return F.when(
            F.col("domain") == domain_id, F.col(f"seat_{domain.index(key)}")
        ).otherwise(0)

    def count_if(self, table: str, condition: Column) -> Column:
        """Return an aggregate counting rows of ``table`` that match ``condition``, in the same scan."""
        self._conditions.append((table, condition))
        is_condition_row = F.col("domain") == -len(self._conditions)
        return F.zeroifnull(F.sum(F.when(is_condition_row, F.col("seat_0"))))

    def summarize(self, agg_structs: Sequence[Column]) -> DataFrame:
        """Return one row for each struct of aggregate expressions."""
        domain_types = [self._common_type(domain) for domain in self._domains]

        def make_tag(
            domain_id: int, key_index: int, values_by_type: Mapping[str, Column]
        ) -> Column:
            """Build a tag struct with one value field per data type, at most one of them set."""
            values = (
                F.lit(values_by_type.get(dtype)).cast(dtype)
                for dtype in sorted(set(domain_types))
            )
            fields = {f"value_{index}": value for index, value in enumerate(values)}
            return make_struct(domain=domain_id, seat=key_index, **fields)

        tags_by_table = defaultdict(list)
        for index, domain in enumerate(self._domains):
            for key_index, (table, column) in enumerate(domain):
                value = {domain_types[index]: F.col(column)}
                tags_by_table[table].append(
                    F.when(F.isnotnull(column), make_tag(index, key_index, value))
                )
        for index, (table, condition) in enumerate(self._conditions, start=1):
            tags_by_table[table].append(F.when(condition, make_tag(-index, 0, {})))

        tags_df = union_all(
            self._tables[name].select(explode_structs(tags))
            for name, tags in tags_by_table.items()
        )
        key_indices = range(max(map(len, self._domains), default=1))
        return (
            tags_df.filter(F.isnotnull("domain"))
            .groupBy(*tags_df.drop("seat").columns)
            .agg(
                *(
                    F.count_if(F.col("seat") == index).alias(f"seat_{index}")
                    for index in key_indices
                )
            )
            .agg(explode_structs(agg_structs))
        )

    def _common_type(self, domain: Sequence[KeyColumn]) -> str:
        values = union_all(
            self._tables[table].select(name).toDF("value") for table, name in domain
        )
        return values.dtypes[0][1]
