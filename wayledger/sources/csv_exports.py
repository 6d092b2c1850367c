"""Load CSV exports that have a header and one record per line, using an explicit schema.

Spark's CSV reader repairs stray quotes and cannot distinguish missing fields from invalid values, so
lines are read as text and validated here.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    when,
)
from pyspark.sql.types import StructType

from wayledger.functions import parsing
from wayledger.schemas import (
    DATE,
    DOUBLE,
    RAW_PAYMENTS,
    RAW_RESERVATIONS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from wayledger.scratch import materialize
from wayledger.sources.tables import Table

LOADED = "loaded"
REJECTED_LINES = schema_of(file_name=STRING, verdict=STRING, rejected_line=STRING)

# Matches a quoted or unquoted field and its trailing comma. \G anchors each match to the end of the previous one.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_FIELD_PARSERS = {
    STRING: lambda text: text,
    DOUBLE: partial(parsing.parse_number, as_type=DOUBLE),
    DATE: parsing.parse_day,
    TIMESTAMP: parsing.parse_utc_time,
}


@dataclass(frozen=True)
class CsvExport:
    """A CSV export definition: its schema, in field order, and its required key columns."""

    schema: StructType
    key: Sequence[str]

    def validate(self, lines_df: DataFrame) -> DataFrame:
        """Parse (file_name, raw_line) rows into a `verdict` and either typed columns or a `rejected_line`.

        Empty lines and headers are skipped anywhere in the file. `verdict` is the first match among
        bad_shape, bad_type, missing_key and loaded. The result is materialized so that filtering by
        `verdict` does not reparse the lines.
        """
        line = col("raw_line")
        column_names = self.schema.names
        records_df = lines_df.filter(~line.isin("", ",".join(column_names)))
        split_df = records_df.withColumn(
            "fields", regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
        )
        raw_values = {
            name: _unquote_field(get("fields", position))
            for position, name in enumerate(column_names)
        }
        typed_df = split_df.withColumns(
            {
                f.name: _FIELD_PARSERS[f.dataType](raw_values[f.name])
                for f in self.schema
            }
        )

        is_well_formed = (size("fields") == len(column_names)) & (
            array_join("fields", ",") == line
        )
        verdict = (
            when(~is_well_formed, "bad_shape")
            .when(
                reduce(
                    or_,
                    (
                        isnull(name) & raw_values[name].isNotNull()
                        for name in column_names
                    ),
                ),
                "bad_type",
            )
            .when(reduce(or_, map(isnull, self.key)), "missing_key")
            .otherwise(LOADED)
        )
        is_loaded = col("verdict") == LOADED
        validated_df = typed_df.withColumn("verdict", verdict).select(
            "file_name",
            "verdict",
            *(when(is_loaded, col(name)).alias(name) for name in column_names),
            when(~is_loaded, line).alias("rejected_line"),
        )
        return materialize(validated_df, "csv")

    def loaded_rows(self, validated_df: DataFrame) -> DataFrame:
        return validated_df.filter(col("verdict") == LOADED).select(self.schema.names)

    def load(self, lines_df: DataFrame, target: Table, quarantine: Table) -> DataFrame:
        """Replace `target` with valid records and `quarantine` with rejected lines; return all validation results."""
        validated_df = self.validate(lines_df)
        target.replace(self.loaded_rows(validated_df))
        quarantine.replace(validated_df.filter(col("verdict") != LOADED))
        return validated_df


PAYMENT_EXPORT = CsvExport(RAW_PAYMENTS, key=("id",))
RESERVATION_EXPORT = CsvExport(
    RAW_RESERVATIONS, key=("reservation_id", "snapshot_date")
)


def _unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Empty fields, quoted or not, become null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
