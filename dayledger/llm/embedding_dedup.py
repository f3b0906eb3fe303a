"""Groups embeddings of one label that point in almost the same direction.

Spherical k-means, fitted on a bounded sample, divides the vectors into cells.
Vectors are compared within their cell, by blocked cosine products in double
precision. No link is lost at the border of two cells: linked unit vectors are
at most ``sqrt(2 - 2 * cosine)`` apart, so a vector that lies no further than
that behind the plane between its own cell and another one visits that cell
as well. Visitors are compared with its members, not with each other.

Equal vectors are one node, however many there are. A large cell is split into
blocks, and every pair of blocks is a task of bounded size, which returns a
link count and one neighbour per vector rather than all pairs.

Defined cases: vectors that are null, zero, hold null or non-finite numbers or
have no label link with nothing; neither do vectors of different lengths; rows
that repeat an id are counted as vectors of their own and share a component
only if linked; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from dayledger.llm.components import components
from dayledger.llm.scratch import written

COSINE = 0.98
#: Vectors that the cells are fitted on, at most.
SAMPLE = 20_000
#: Vectors for each cell, about, and the least and largest number of cells; blocks bound the work beyond.
#: More cells mean fewer comparisons, but more cells that a vector near their borders visits.
PER_CELL, MIN_CELLS, MAX_CELLS = 20_000, 8, 4_096
BLOCK = 1_024


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of unit vectors by cosine; the first ones are chosen far from each other."""
    centres = vectors[:1]
    nearest = vectors @ centres[0]
    while len(centres) < min(k, len(vectors)):
        centres = np.concatenate([centres, vectors[[nearest.argmin()]]])
        nearest = np.maximum(nearest, vectors @ centres[-1])
    for _ in range(rounds):
        cell = (vectors @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, cell, vectors)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 0, total / np.maximum(size, 1e-12), centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and cells in which unit vectors take part, and whether it is their own cell."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) <= 512 else None
    score = vectors @ centres.T
    own = score.argmax(axis=1)
    lead = score[np.arange(len(score)), own][:, None] - score
    distance = apart[own] if apart is not None else np.sqrt(np.maximum(2 - 2 * centres[own] @ centres.T, 0))
    rows, cells = np.nonzero(lead <= reach * distance + 1e-9)
    return rows, cells, own[rows] == cells


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _lowest_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest node that each row and column reaches within a block of links."""
    top = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, top).min(axis=1, initial=top))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], top).min(axis=0, initial=top))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def link_nodes(nodes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``node, links, low`` from ``node, label, vector, copies``: linked vectors, and a node of the same component."""
    spark = nodes.sparkSession
    n = nodes.count()
    sample = nodes.select("node", "vector").orderBy("node").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    sizes = np.array([len(v) for v in sample], np.int64)
    length = int(np.bincount(sizes).argmax()) if len(sizes) else 0
    usual = _matrix(sample.filter(pa.array(sizes == length))) if length else np.zeros((0, 1))
    k = min(MAX_CELLS, max(MIN_CELLS, -(-n // PER_CELL)))
    centres = spark.sparkContext.broadcast(spherical_kmeans(_unit(usual), k) if len(usual) else usual)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            own_length = vectors.value_lengths().to_numpy()
            rows = np.flatnonzero(own_length == length)
            at, cells, home = cells_of(_unit(_matrix(vectors.take(pa.array(rows)))), centres.value, cosine) if len(rows) else ([], [], [])
            other = np.flatnonzero(own_length != length)  # a cell of their own for each length
            at = np.concatenate([rows[at], other]).astype(np.int64)
            cells = np.concatenate([cells, -own_length[other]]).astype(np.int64)
            home = np.concatenate([home, np.ones(len(other))]).astype(bool)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, pa.array(cells), pa.array(home)], names=schema.names)

    schema = StructType([*nodes.schema, StructField("cell", LongType()), StructField("home", BooleanType())])
    members = nodes.mapInArrow(assign, schema)
    counts = members.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK).alias("own"), F.ceil(F.count_if(~F.col("home")) / BLOCK).alias("visiting")
    )
    # A cell's own blocks come first. Visitors meet those only; a cell without vectors of its own has nothing to compare.
    at = F.xxhash64("node")
    block = F.when(F.col("home"), F.pmod(at, F.col("own"))).otherwise(F.col("own") + F.pmod(at, F.col("visiting")))
    blocked = members.join(counts.where("own > 0"), ["label", "cell"]).withColumn("block", block)
    met = F.col("own") + F.when(F.col("home"), F.col("visiting")).otherwise(0)
    paired = blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
    paired = paired.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})

    def compare(table: pa.Table) -> pa.Table:
        node, copies, home = (table[c].to_numpy() for c in ("node", "copies", "home"))
        vectors, block = _unit(_matrix(table["vector"])), table["block"].to_numpy()
        a = np.flatnonzero(block == table["first"][0].as_py())
        b = np.flatnonzero(block == table["second"][0].as_py())
        linked = vectors[a] @ vectors[b].T >= cosine
        linked &= node[a][:, None] != node[b]
        links = np.zeros(len(node), np.int64)
        links[a] += linked @ copies[b]
        if len(a) and len(b) and a[0] != b[0]:
            links[b] += copies[a] @ linked
        low = node.copy()
        rows, columns = linked.any(axis=1), linked.any(axis=0)
        low_a, low_b = _lowest_linked(linked[np.ix_(rows, columns)], node[a[rows]], node[b[columns]])
        low[a[rows]] = low_a
        low[b[columns]] = np.minimum(low[b[columns]], low_b)
        links[~home] = 0
        found = np.flatnonzero((links > 0) | (low != node))
        return pa.table({"node": node[found], "links": links[found], "low": low[found]})

    groups = paired.select("label", "cell", "first", "second", "node", "copies", "home", "block", "vector")
    return groups.groupBy("label", "cell", "first", "second").applyInArrow(compare, "node bigint, links bigint, low bigint")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` from ``vec_id, embedding, label``."""
    numbers = F.col("embedding").cast("array<double>")
    usable = (
        F.col("label").isNotNull()
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0)
    )
    node = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", numbers.alias("vector"), node.alias("node"))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("lowest")
    )
    nodes = written(nodes, "vectors")
    linked = written(link_nodes(nodes.drop("lowest"), cosine), "vector-links")
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    parts = components(linked.select(F.col("node").alias("a"), F.col("low").alias("b")))
    known = (
        nodes.select("node", "copies", "lowest")
        .join(links, "node", "left")
        .join(parts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    lowest = known.groupBy("component").agg(F.min("lowest").alias("component_id"))
    known = known.join(lowest.withColumnRenamed("component", "_component"), F.bitwise_not("component") == F.bitwise_not("_component"))
    known = known.select(
        F.bitwise_not("node").alias("key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.select("vec_id", "node").join(known, F.bitwise_not("node") == F.col("key"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
