"""Tables found in Spark's catalog by name instead of in a folder, with their own column names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NamedTables:
    """A shop's tables in the catalog; jobs take it in place of a folder of tables.

    ``names`` gives the catalog name (``table``, ``schema.table`` or ``catalog.schema.table``)
    of each table that the jobs read, such as ``order_lines``.  ``columns`` says, for tables
    whose columns have other names, which column holds each of the library's columns; columns
    that it doesn't list keep their names.
    """

    names: Mapping[str, str]
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The table with the library's column names; fails where the catalog lacks it or a mapped column."""
        if table not in self.names:
            raise ValueError(f"no catalog name given for the table {table}")
        found, own = spark.table(self.names[table]), self.columns.get(table, {})
        missing = sorted(set(own.values()) - set(found.columns))
        if missing:
            raise ValueError(f"{self.names[table]} has no column {', '.join(missing)}")
        others = [c for c in found.columns if c not in own and c not in own.values()]
        return found.select(*[F.col(f"`{theirs}`").alias(ours) for ours, theirs in own.items()], *[f"`{c}`" for c in others])
