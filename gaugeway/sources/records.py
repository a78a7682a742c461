"""Parse raw lines into typed records. Malformed lines are flagged instead of failing the job."""

import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.functions.fields import split_csv_line
from gaugeway.functions.numbers import parse_number, parse_value
from gaugeway.plans.reuse import with_column_no_pushdown
from gaugeway.sources.schemas import Columns


@dataclass(frozen=True)
class RecordLayout:
    """The layout of a delimited record. Lines are split on every separator, ignoring quotes.

    ``fields`` maps each field, in line order, to its SQL type, or to None if it must be present
    but is neither validated nor kept. With ``allow_extra``, additional fields are ignored.
    Otherwise the field count must match exactly, excluding trailing empty fields.
    """

    separator: str
    fields: dict[str, str | None]
    allow_extra: bool = False

    @property
    def columns(self) -> list[str]:
        return [name for name, type_name in self.fields.items() if type_name]

    def values(self, fields: Column) -> dict[str, Column]:
        """Return a typed expression for each output column. Unparseable numbers become null."""
        return {
            name: parse_value(F.get(fields, position), type_name)
            for position, (name, type_name) in enumerate(self.fields.items())
            if type_name
        }

    def fault(self, fields: Column, values: Iterable[Column | str]) -> Column:
        """Return the rejection reason: 'field_count', 'bad_number', or null for a valid record."""
        has_null_value = reduce(operator.or_, map(F.isnull, values))
        return F.when(~self._count_fits(fields), "field_count").when(
            has_null_value, "bad_number"
        )

    def _count_fits(self, fields: Column) -> Column:
        expected_count = len(self.fields)
        has_enough_fields = F.size(fields) >= expected_count
        if self.allow_extra:
            return has_enough_fields
        extra_text = F.array_join(
            F.slice(fields, expected_count + 1, F.size(fields)), ""
        )
        return (
            has_enough_fields
            & (F.get(fields, expected_count - 1) != "")
            & (extra_text == "")
        )


def parse_delimited(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add the layout's typed columns and a rejection ``reason``, which is null for valid lines."""
    fields = F.col("_fields")
    return (
        with_column_no_pushdown(
            lines, "_fields", F.split("line", re.escape(layout.separator))
        )
        .withColumns(layout.values(fields))
        .withColumn("reason", layout.fault(fields, layout.columns))
        .drop("_fields")
    )


def parse_csv(lines: DataFrame, columns: Columns) -> DataFrame:
    """Parse CSV lines, adding the typed ``columns`` and a ``malformed`` flag.

    Empty fields, missing fields and unparseable numbers become null; extra fields are ignored.
    A record is malformed if its field count is wrong or a non-empty numeric field fails to parse.
    """
    fields = F.col("_fields")
    column_exprs = {}
    is_malformed = F.size(fields) != len(columns)
    for position, (name, type_name) in enumerate(columns.items()):
        raw_value = F.get(fields, position)
        if type_name == "string":
            column_exprs[name] = F.when(raw_value != "", raw_value)
        else:
            column_exprs[name] = parse_number(raw_value, type_name)
            is_malformed |= (raw_value != "") & F.isnull(name)
    return (
        with_column_no_pushdown(lines, "_fields", split_csv_line(F.col("line")))
        .withColumns(column_exprs)
        .select(*lines.columns, *columns, is_malformed.alias("malformed"))
    )
