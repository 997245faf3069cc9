"""Table definitions, persisted with each table so that later sessions can look them up."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from tripmill.operators.checks import Check, SqlCheck, check_from_json, check_to_json


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table.

    Attributes:
        name: The qualified name, as `layer.table`.
        time_column: The column used to partition the table by month or day, or None if it is unpartitioned.
        schema: The declared columns. A stored table may have more; a missing table reads as empty with this schema.
        primary_key: The columns that uniquely identify a row. Used as the default merge key.
        checks: The data quality checks that `plans.checking` runs and records after a write.
        descriptions: Column descriptions, keyed by column name.
        grain: `month` or `day`, to override the warehouse's partition grain.
    """

    name: str
    time_column: str | None = None
    schema: StructType | None = None
    primary_key: tuple[str, ...] = ()
    checks: tuple[Check | SqlCheck, ...] = ()
    descriptions: Mapping[str, str] = field(default_factory=dict, hash=False)
    grain: str | None = None

    @property
    def layer(self) -> str:
        """The layer part of the qualified table name."""
        return self.name.partition(".")[0]

    def to_json(self) -> dict:
        """Serialize the spec to a JSON-compatible dict. The grain is omitted because the stored partitions identify it."""
        return {
            "name": self.name,
            "time_column": self.time_column,
            "schema": self.schema and self.schema.jsonValue(),
            "primary_key": list(self.primary_key),
            "checks": list(map(check_to_json, self.checks)),
            "descriptions": dict(self.descriptions),
        }

    @classmethod
    def from_json(cls, data: Mapping) -> TableSpec:
        """Deserialize a spec from the output of `to_json`."""
        schema = data["schema"] and StructType.fromJson(data["schema"])
        checks = tuple(map(check_from_json, data["checks"]))
        return cls(
            data["name"],
            data["time_column"],
            schema,
            tuple(data["primary_key"]),
            checks,
            data["descriptions"],
        )
