"""Mixes sources to target weights along a curriculum that changes over time.

Every source has a weight and a schedule of it over the training run. The
weights share out the words of the corpus; no source is taken more than three
times over, and what it can't give goes to the others by weight. A source's
documents come in an order drawn from their ids. The words taken before a
document, as a share of the source's target, are looked up in the integral of
the source's schedule: the time at which that much has been demanded is the
document's position in training. Documents are then sorted by position.

Whole documents are taken, so a source misses its target by at most half of
the document at its end.

Defined cases: a null text has size 0; documents without words are never
taken; a null source is a source of its own, after all others; repeated rows
are separate documents; reruns on the same rows give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Weight of a source at the start and the end of training, relative to its mean; by place like the weights.
SCHEDULES = ((1.3, 0.7), (1.0, 1.0), (0.6, 1.4))
MAX_PASSES = 3
#: Documents of a source that one window of running sums holds, about.
BUCKET_DOCS = 10_000
#: Sources that may be broadcast (a name and a few numbers each).
BROADCAST_SOURCES = 10_000
SEED = 7


def text_size(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, ...`` from one row per source.

    Water-filling: sources above their limit are held at it, and the rest is
    shared by weight again, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one short row per source

    def by_place(values: tuple | list) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.col("place") % len(values) + 1).cast("int"))

    sources = written(
        sizes.withColumn("place", F.row_number().over(order) - 1)
        .withColumns({"weight": by_place(WEIGHTS).cast("double"), "limit": F.col("source_size") * MAX_PASSES})
        .withColumns({"early": by_place([s[0] for s in SCHEDULES]), "late": by_place([s[1] for s in SCHEDULES])}),
        "sources",
    )
    level = 0.0
    while True:
        held = F.col("weight") * level >= F.col("limit")
        total, full, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(held, F.col("limit"))), F.sum(F.when(~held, F.col("weight")))
        ).first()
        new = ((total or 0) - (full or 0)) / weight if weight else level
        if new <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, F.col("limit").cast("double")))
        level = new


def position(share: Column, early: Column, late: Column) -> Column:
    """The time from 0 to 1 at which a linear schedule has demanded a share of its total.

    Demand up to time t is ``early * t + (late - early) * t^2 / 2``, and 1 at the end.
    """
    slope = late - early
    return 2 * share / (early + F.sqrt(early * early + 2 * slope * share))


def mix_sources(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents with ``size, source_size, target, taken`` and ``positions``, one for each time it is taken."""
    added = {"size", "source_size", "target", "taken", "positions"}
    own = [c for c in docs.columns if c.lower() not in added and (keep_text or c != text_col)]
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"),
        F.col("source"),
        text_size(text_col).alias("size"),
        (F.xxhash64(F.lit(SEED), "doc_id") / 2.0**64 + 0.5).alias("draw"),
        F.xxhash64(text_col).alias("tie"),
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes).select(
        F.col("source").alias("_source"), "source_size", "target", "early", "late",
        F.ceil(F.col("n_docs") / BUCKET_DOCS).alias("buckets"),
    )
    known = F.broadcast(targets) if targets.count() <= BROADCAST_SOURCES else targets
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "bucket", F.floor(F.col("draw") * F.col("buckets"))
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "doc.doc_id", "size", "tie").rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))
    )
    reached = F.transform(
        F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), lambda k: k * F.col("source_size") + F.col("before") + F.col("inside")
    )
    taken = F.filter(reached, lambda at: (F.col("size") > 0) & (at + F.col("size") / 2 < F.col("target")))
    return running.withColumn("reached", taken).select(
        *[F.col("doc").getField(c).alias(c) for c in own],
        "size",
        "source_size",
        "target",
        (F.size("reached") * F.col("size")).alias("taken"),
        F.transform("reached", lambda at: position(at / F.col("target"), F.col("early"), F.col("late"))).alias("positions"),
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is taken, sorted by ``position``."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")
