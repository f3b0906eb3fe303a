"""Column expressions that turn one raw JSON Lines line into its records.

The expressions reproduce how Spark's JSON file reader treats a line in its
default permissive mode, so a table or stream of lines can be parsed with the
same outcome as reading the files, while keeping per-line provenance such as
the file name and landing time:

* a blank or white-space-only line gives no record;
* a JSON array gives one record per element (none when empty), and an array
  that cannot be read as objects gives one all-null record;
* any other line gives exactly one record; a line that does not parse
  (cut off, junk, ``null``) gives one record whose fields are all null;
* a field is null when its key is missing, null, in another letter case or of
  another JSON type, while the other fields of the record are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.schemas import RAW_RECORD

# Characters the JSON parser skips between tokens.
JSON_WHITESPACE = " \t\r\n"


def leading_trimmed(line: Column | str) -> Column:
    """The line without the white space the JSON parser skips at its start."""
    col = F.col(line) if isinstance(line, str) else line
    return F.ltrim(col, F.lit(JSON_WHITESPACE))


def is_blank_line(line: Column | str) -> Column:
    """True for empty lines and lines of JSON white space only."""
    return leading_trimmed(line) == F.lit("")


def null_record(schema: T.StructType = RAW_RECORD) -> Column:
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def records_of_line(line: Column | str, schema: T.StructType = RAW_RECORD) -> Column:
    """Array of the records that one line yields, following the file reader."""
    col = F.col(line) if isinstance(line, str) else line
    head = leading_trimmed(col)
    as_array = F.from_json(col, T.ArrayType(schema))
    as_object = F.from_json(col, schema)
    return (
        F.when(head == F.lit(""), F.array().cast(T.ArrayType(schema)))
        .when(head.startswith("["), F.coalesce(as_array, F.array(null_record(schema))))
        .otherwise(F.array(F.coalesce(as_object, null_record(schema))))
    )


def all_fields_null(record: Column, schema: T.StructType = RAW_RECORD) -> Column:
    """True when every field of a parsed record is null."""
    checks = [record.getField(f.name).isNull() for f in schema.fields]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out
