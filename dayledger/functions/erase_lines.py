"""Raw lines without the records of one user; everything else in them reads as before."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayledger.functions.json_lines import leading_trimmed

# An object up to where another one follows it without a comma. The reader stops there, too.
_FIRST_OBJECT = r"""^(\s*(?:[^"'}]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|\}(?!\s*\{))*+\})\s*\{.*$"""


def may_name_user(line: Column, user_id: int) -> Column:
    """Cheap test that holds for every line with a record of the user.

    An id is written in digits, or in exponent form.
    """
    return line.contains(str(user_id)) | line.rlike(r"""(?i)user_id["']?\s*:\s*["']?\s*[-+.\d]+e""")


def _names_user(text: Column, user_id: int) -> Column:
    """The text has the user's id after a ``user_id`` key, and not a longer number."""
    return text.rlike(rf"""(?i)user_id["']?\s*:\s*["']?\s*{user_id}(\.0*)?(?!\.?\d)""")


def _of_user(record: Column, user_id: int) -> Column:
    """Whether a record, read as a map of texts, is the user's; quoted and decimal ids count."""
    same = F.exists(
        F.map_entries(record), lambda e: (F.lower(e["key"]) == "user_id") & (F.trim(e["value"]).try_cast("decimal(38,6)") == F.lit(user_id))
    )
    return F.coalesce(same, F.lit(False))


def without_user(line: Column, user_id: int) -> Column:
    """The line without the user's records, null where nothing is left of it.

    Of an array only the user's elements go. Of objects run together the first
    decides, since no other is ever read; the user's data behind it is cut off.
    A line that can't be read goes if it names the user.
    """
    record, elements = F.from_json(line, "map<string,string>"), F.from_json(line, "array<string>")
    kept = F.filter(elements, lambda e: ~_of_user(F.from_json(e, "map<string,string>"), user_id))
    array = F.when(F.size(kept) == F.size(elements), line).when(F.size(kept) > 0, F.concat(F.lit("["), F.array_join(kept, ",", "null"), F.lit("]")))
    first = F.regexp_replace(line, _FIRST_OBJECT, "$1")
    behind = F.substr(line, F.char_length(first) + 1)
    single = F.when(~_of_user(record, user_id), F.when(_names_user(behind, user_id), first).otherwise(line))
    return (
        F.when(leading_trimmed(line).startswith("[") & elements.isNotNull(), array)
        .when(record.isNotNull(), single)
        .when(~_names_user(line, user_id), line)
    )
