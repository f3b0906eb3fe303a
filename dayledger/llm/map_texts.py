"""Runs numpy work over whole texts, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayledger.llm.text_arrays import chunks, utf8

#: Takes the bytes and offsets of some texts, returns one array for each added column.
TextWork = Callable[[np.ndarray, np.ndarray], list]


def map_texts(docs: DataFrame, text_col: str, added: str, work: TextWork, keep_text: bool = True) -> DataFrame:
    """``docs`` with the columns that ``work`` computes from each text.

    Added columns replace own columns of the same name.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    own = [c for c in docs.columns if c.lower() not in names and (keep_text or c != text_col)]
    taken = own if keep_text else [*own, text_col]
    given, place = docs.select([F.col(f"`{c}`") for c in taken]), taken.index(text_col)
    schema = StructType([*given.schema.fields[: len(own)], *new.fields])
    arrow = pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(place))
            for low, high in chunks(offsets):
                part = offsets[low : high + 1]
                made = work(data[part[0] : part[-1]], part - part[0])
                columns = [c.slice(low, high - low) for c in batch.columns[: len(own)]]
                columns += [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, arrow.types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return given.mapInArrow(run, schema)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(), "boolean": pa.bool_()}[name]
