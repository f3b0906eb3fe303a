"""Removes passages of three or more lines that already occurred elsewhere.

Every three consecutive lines form a window. Where the same three lines occur
more than once in the corpus, the first occurrence (lowest document id, then
position) stays and the lines under all later ones go. Overlapping windows
merge, so a shared passage of any length from three lines goes as a whole.

Defined cases:
- a null text stays null; texts under three lines are unchanged;
- windows of blank lines only are no passages;
- rows that repeat both id and text count as one document and get equal results;
- a null id sorts before all others; other columns are returned unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.rows import pack, unpack

WINDOW_LINES = 3
WHITE_SPACE = " \t\n\v\f\r"


def _windows(lines: Column) -> Column:
    """Hash of each window over an array of line hashes, null where all lines are blank."""

    def window(line: Column, at: Column) -> Column:
        rest = [F.get(lines, at + k) for k in range(1, WINDOW_LINES)]
        filled = reduce(Column.bitwiseOR, rest, line).bitwiseAND(1) == 1
        return F.when(filled, F.xxhash64(line, *rest))

    return F.transform(F.slice(lines, 1, F.greatest(F.size(lines) - (WINDOW_LINES - 1), F.lit(0))), window)


def _line_hash(line: Column) -> Column:
    """Hash of a line, odd unless the line is blank: empty or nothing but white space.

    It is never null: hashing a window skips nulls, and windows that differ
    only in where their blank lines are would then be the same.
    """
    return F.when(F.btrim(line, F.lit(WHITE_SPACE)) != "", F.xxhash64(line).bitwiseOR(1)).otherwise(F.xxhash64(line).bitwiseAND(-2))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Later occurrences of windows: ``id, text_key, places`` with ascending line numbers from 0."""
    hashes = F.transform(F.split(text_col, "\n", -1), _line_hash)
    windows = (
        docs.where(F.instr(text_col, "\n") > 0)
        .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), hashes.alias("lines"))
        .select("id", "text_key", F.posexplode(_windows(F.col("lines"))).alias("place", "window"))
        .where("window IS NOT NULL")
    )
    spot = F.struct("id", "text_key", "place")
    firsts = (
        windows.groupBy("window")
        .agg(F.min(spot).alias("first"), F.max(spot).alias("last"))
        .where("first < last")
        .select(F.bitwise_not("window").alias("key"), "first")
    )
    # The inverted key makes the join shuffle both sides itself, so that adaptive
    # execution can split a passage that a large part of all documents share.
    return (
        windows.join(firsts, F.bitwise_not("window") == F.col("key"))
        .where(spot > F.col("first"))
        .groupBy("id", "text_key")
        .agg(F.array_sort(F.collect_set("place")).alias("places"))
    )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without later copies of passages, plus ``n_lines`` and ``n_removed_lines``."""
    found = repeated_windows(docs, id_col, text_col).select(
        F.col("id").alias("_id"), F.col("text_key").alias("_text_key"), F.col("places").alias("_places")
    )
    places = F.col("_places")
    opens = F.filter(places, lambda p, i: (i == 0) | (p > F.get(places, i - 1) + WINDOW_LINES))
    closes = F.transform(
        F.filter(places, lambda p, i: (i == F.size(places) - 1) | (F.get(places, i + 1) > p + WINDOW_LINES)),
        lambda p: p + WINDOW_LINES,
    )
    packed = pack(docs, id_col, text_col, ("n_lines", "n_removed_lines"))
    joined = packed.join(
        found, packed["id"].eqNullSafe(found["_id"]) & (F.xxhash64(packed["text"]) == found["_text_key"]), "left"
    )
    parts = joined.withColumns({"lines": F.split("text", "\n", -1), "from": F.concat(F.array(F.lit(0)), closes), "to": opens})
    kept = F.flatten(
        F.transform("from", lambda start, i: F.slice("lines", start + 1, F.coalesce(F.get("to", i), F.size("lines")) - start))
    )
    parts = parts.withColumn("kept", F.when(places.isNotNull(), kept))
    return parts.select(
        *unpack(packed, docs.columns, text_col, F.coalesce(F.array_join("kept", "\n"), F.col("text"))),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed_lines"),
    )
