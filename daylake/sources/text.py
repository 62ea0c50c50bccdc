"""Parsing options and schema inference for folders of delimited text files."""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, mode, regexp_count, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from daylake.errors import MissingSourceError
from daylake.quoting import string

# Matches non-empty lines of only whitespace or control characters, which Spark's CSV reader skips.
BLANK_LINE = r"value RLIKE r'\A[\x00-\x20]+\z'"


@dataclass(frozen=True)
class TextFormat:
    """Options for parsing delimited text files into string columns.

    Fields may be enclosed in double quotes, with embedded quotes escaped by doubling. Empty lines
    and lines starting with # are ignored. Empty and missing fields are null; extra fields are dropped.

    If `columns` is empty, names come from the trimmed header fields. Without a header, columns are
    named c0, c1, ... based on the most common field count.

    Large files are split across tasks. Spark's CSV reader drops each file's header, but it also drops
    whitespace-only lines, so a text reader recovers lines matching `BLANK_LINE` and `fields` parses them.
    """

    delimiter: str = ","
    header: bool = True
    columns: tuple[str, ...] = ()

    def options(self) -> dict[str, str]:
        """Return the Spark CSV reader options for this format."""
        return {
            "sep": self.delimiter,
            "header": str(self.header).lower(),
            "quote": '"',
            "escape": '"',
            "comment": "#",
            "lineSep": "\n",
            "mode": "PERMISSIVE",
        }

    def fields(self, schema: StructType) -> str:
        """Return a SQL expression that parses the `value` column into the columns of `schema`."""
        options_sql = ", ".join(
            f"{string(name)}, {string(value)}" for name, value in self.options().items()
        )
        return f"inline(array(from_csv(value, {string(schema.toDDL())}, map({options_sql}))))"

    def schema(self, spark: SparkSession, folder: str) -> StructType:
        return StructType(
            [
                StructField(name, StringType())
                for name in self.columns or self._names(spark, folder)
            ]
        )

    def _names(self, spark: SparkSession, folder: str) -> tuple[str, ...]:
        line = col("value")
        lines = spark.read.text(folder, lineSep="\n").filter(
            (line != "") & ~line.startswith("#")
        )
        # Large files are read in splits, and only the first split starts with the header.
        first_row = lines.filter(col("_metadata.file_block_start") == 0).first()
        if first_row is None:
            raise MissingSourceError(f"{folder} has no line to take the columns from")
        if self.header:
            (header_names,) = csv.reader([first_row.value], delimiter=self.delimiter)
            return tuple(name.strip(" ") for name in header_names)
        # Use the most common field count. Spark would use the first line, which may have too few or too many fields.
        field_count = (
            regexp_count(
                regexp_replace(line, '"[^"]*"', ""), lit(rf"\Q{self.delimiter}\E")
            )
            + 1
        )
        return numbered_columns(
            lines.agg(mode(field_count, deterministic=True)).first()[0]
        )


def numbered_columns(count: int) -> tuple[str, ...]:
    return tuple(f"c{index}" for index in range(count))
