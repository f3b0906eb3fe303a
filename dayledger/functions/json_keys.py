"""Keys and value types that JSON Lines really hold, whatever schema they are read with."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.functions.json_lines import leading_trimmed

# Any JSON string, in either kind of quotes. The possessive groups keep long strings off the stack.
_STRING = r"""(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+')"""
_MARK = "s"


def marked_objects(line: Column | str) -> Column:
    """The JSON objects of a line as maps of texts, all strings marked by a leading ``s``.

    The mark tells a quoted number from a number once both are texts. Lines
    without a readable object give an empty array; of objects run together
    only the first is read, as the file reader does.
    """
    col = F.col(line) if isinstance(line, str) else line
    marked = F.regexp_replace(col, _STRING, f"$1$3{_MARK}$2$4")
    one = F.from_json(marked, "map<string,string>")
    many = F.from_json(marked, "array<map<string,string>>")
    found = F.when(leading_trimmed(col).startswith("["), many).when(one.isNotNull(), F.array(one))
    return F.coalesce(found, F.array().cast("array<map<string,string>>"))


def unmarked(text: Column) -> Column:
    return F.substr(text, F.lit(len(_MARK) + 1))


def json_type(value: Column) -> Column:
    """Type of a marked value: string, integer, decimal, boolean, null, object or array."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_MARK), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )
