"""Carries a table's own columns through an operator, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(docs: DataFrame, id_col: str, text_col: str, added: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``text`` and all other columns as one struct ``doc``.

    Columns named like one that the operator adds are left out, so that the
    result never holds a name twice.
    """
    taken = {text_col.lower(), *(name.lower() for name in added)}
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*own).alias("doc"))


def unpack(packed: DataFrame, columns: list[str], text_col: str, text: Column | None = None) -> list[Column]:
    """The packed columns under their names and in the order of ``columns``; ``text`` replaces the text."""
    names = {*packed.schema["doc"].dataType.names}
    text = F.col("text") if text is None else text
    return [text.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in columns if c in names or c == text_col]
