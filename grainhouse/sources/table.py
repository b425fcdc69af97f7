"""Table declarations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's schema, constraints and storage layout.

    Attributes:
        name: Name of the table and of its folder.
        columns: Spark SQL type of each column, in schema order.
        key: Primary key columns. A load with duplicate keys or a null in any key column is rejected.
        enums: Allowed values for each enum column. Null is also allowed.
        partition_by: Partition column. Partitions can be read and overwritten individually.
        sort_by: Sort order within each file, which improves compression and row-group pruning.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    enums: Mapping[str, Sequence[str]] = field(default_factory=dict)
    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def placed_key(self) -> list[str]:
        """The primary key plus the partition column. A row that changes partition counts as a delete and an insert."""
        return list(dict.fromkeys([*self.key, *filter(None, [self.partition_by])]))

    def bind(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` by name and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, which the optimizer can eliminate from joins and unions."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)
