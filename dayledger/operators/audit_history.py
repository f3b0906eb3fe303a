"""Flat, typed history of captured audit documents.

Audit documents are JSON objects written per date and job
(``<root>/audit/dt=D/<job>.json``); each run overwrote its file, so captured
copies of those files are the history. These operators turn captures into
one row per distinct document version, quarantine captures that are not
valid JSON (cut off mid-write), and answer the usual questions about runs.

Audit data is small (one document per job run), but nothing here relies on
it: all work is ordinary grouping on ``(path, body)`` or ``(dt, job)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.schemas import AUDIT_HISTORY_COLUMNS

_NESTED_RESULT = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("raw", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("dedup", T.LongType()),
        T.StructField("dup_rate", T.DoubleType()),
        T.StructField("elapsed_seconds", T.DoubleType()),
    ]
)

# Fields read from an audit document; any other key is ignored.
AUDIT_DOCUMENT = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("written_at_utc", T.StringType()),
        T.StructField("elapsed_seconds", T.DoubleType()),
        T.StructField("raw", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("dedup", T.LongType()),
        T.StructField("dup_removed", T.LongType()),
        T.StructField("dup_rate", T.DoubleType()),
        T.StructField("events_requested", T.LongType()),
        T.StructField("generated_raw", T.BooleanType()),
        T.StructField("downstream_force", T.BooleanType()),
        T.StructField(
            "daily_metrics",
            T.StructType(
                [
                    T.StructField("event_date", T.StringType()),
                    T.StructField("total_events", T.LongType()),
                    T.StructField("dau", T.LongType()),
                ]
            ),
        ),
        T.StructField("ingest", _NESTED_RESULT),
        T.StructField("aggregate", _NESTED_RESULT),
    ]
)


def is_json_object(text: F.Column) -> F.Column:
    """Whether a text is one JSON object with nothing before or after it.

    The parser stops at the end of the first value and ignores what follows.
    Inside an array and inside an object, following text ends up between the
    value and the closing bracket; no text is valid in both places.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    kind = F.schema_of_variant(F.try_variant_get(in_object, "$.d", "variant"))
    return F.coalesce(in_array.isNotNull() & kind.startswith("OBJECT"), F.lit(False))


def _document(value: F.Column, fields: T.StructType, path: str = "$") -> F.Column:
    """The fields of a parsed object, each converted on its own; null where it can't be."""

    def read(field: T.StructField) -> F.Column:
        at = f"{path}.{field.name}"
        if not isinstance(field.dataType, T.StructType):
            return F.try_variant_get(value, at, field.dataType.simpleString())
        inner = F.try_variant_get(value, at, "variant")
        return F.when(inner.isNotNull() & ~F.is_variant_null(inner), _document(value, field.dataType, at))

    return F.struct(*[read(f).alias(f.name) for f in fields])


def _job_of_path(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]+)\.json$", 1)


def parse_captures(captures: DataFrame) -> DataFrame:
    """Parse each distinct ``(path, body)`` once, keeping its earliest capture.

    Output: path, body, captured_at (earliest), first_doc_id, ``doc`` (the
    parsed document) and ``parsed`` (body is one valid JSON object).
    """
    versions = captures.groupBy("path", "body").agg(
        F.min("captured_at").alias("captured_at"),
        F.min("doc_id").alias("first_doc_id"),
    )
    parsed = versions.withColumns({"_value": F.try_parse_json("body"), "parsed": is_json_object(F.col("body"))})
    return parsed.withColumn("doc", _document(F.col("_value"), AUDIT_DOCUMENT)).drop("_value")


def rejected_captures(captures: DataFrame) -> DataFrame:
    """``doc_id, path`` of every capture whose body is not one valid JSON object."""
    return captures.where(~is_json_object(F.col("body"))).select("doc_id", "path")


def flatten_versions(parsed: DataFrame) -> DataFrame:
    """Flat audit rows of parsed versions (see ``AUDIT_HISTORY_COLUMNS``)."""
    d = F.col("doc")
    return parsed.where(F.col("parsed")).select(
        F.col("path"),
        _job_of_path(F.col("path")).alias("job"),
        d["dt"].alias("dt"),
        d["status"].alias("status"),
        d["reason"].alias("reason"),
        d["error"].alias("error"),
        F.try_to_timestamp(d["written_at_utc"]).alias("written_at_utc"),
        F.col("captured_at"),
        d["elapsed_seconds"].alias("elapsed_seconds"),
        d["raw"].alias("raw"),
        d["valid"].alias("valid"),
        d["dedup"].alias("dedup"),
        d["dup_removed"].alias("dup_removed"),
        d["dup_rate"].alias("dup_rate"),
        d["daily_metrics"]["total_events"].alias("total_events"),
        d["daily_metrics"]["dau"].alias("dau"),
        d["events_requested"].alias("events_requested"),
        d["downstream_force"].alias("forced"),
    )


def audit_versions(captures: DataFrame) -> DataFrame:
    """One flat row per distinct valid document version, earliest capture kept."""
    return flatten_versions(parse_captures(captures)).select(*AUDIT_HISTORY_COLUMNS)


def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` that add a version or an earlier capture of one.

    Versions are keyed by ``(path, written_at_utc)``. A row is new when the
    key is unknown or its ``captured_at`` is earlier than every stored row of
    the key, so batches may arrive in any order, and appending the result
    makes a repeated merge of the same captures a no-op.
    """
    first = existing.groupBy("path", "written_at_utc").agg(F.min("captured_at").alias("_first"))
    joined = incoming.join(first, ["path", "written_at_utc"], "left")
    return joined.where(F.col("_first").isNull() | (F.col("captured_at") < F.col("_first"))).drop("_first")


def pick_per_key(df: DataFrame, key: list[str], order: list[str], latest: bool) -> DataFrame:
    """One row per ``key``: the one with the largest (or smallest) ``order`` values.

    Expressed as the max (or min) of a struct that leads with ``order``, so
    each task reduces its rows of a key before the shuffle and a key with
    very many rows costs no more than any other.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = (F.max if latest else F.min)(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*key).agg(best).select(
        *[F.col(c) if c in key else F.col("_best").getField(c).alias(c) for c in df.columns]
    )


def earliest_versions(stored: DataFrame) -> DataFrame:
    """One row per ``(path, written_at_utc)``: the one with the earliest capture."""
    return pick_per_key(stored, ["path", "written_at_utc"], ["captured_at"], latest=False)


def latest_state(versions: DataFrame) -> DataFrame:
    """The latest version per ``(dt, job)`` by ``written_at_utc``."""
    latest = pick_per_key(versions, ["dt", "job"], ["written_at_utc", "path"], latest=True)
    return latest.select(
        "dt", "job", "status", "written_at_utc", "raw", "valid", "dedup", "dup_rate", "total_events", "dau"
    )


def run_history(versions: DataFrame) -> DataFrame:
    """Per ``(dt, job)``: runs by outcome and the first and last run times."""
    return versions.groupBy("dt", "job").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.min("written_at_utc").alias("first_run"),
        F.max("written_at_utc").alias("last_run"),
    )


def job_duration_stats(versions: DataFrame) -> DataFrame:
    """Per job: elapsed-time summary of successful runs and events written."""
    ok = versions.where((F.col("status") == "success") & F.col("elapsed_seconds").isNotNull())
    written = (
        F.when(F.col("job") == "ingest", F.col("dedup"))
        .when(F.col("job") == "aggregate", F.col("total_events"))
    )
    return ok.groupBy("job").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("elapsed_seconds").alias("min_seconds"),
        F.max("elapsed_seconds").alias("max_seconds"),
        F.avg("elapsed_seconds").alias("mean_seconds"),
        F.sum(written).cast("bigint").alias("total_events_written"),
    )


def failed_dates(versions: DataFrame) -> DataFrame:
    """``(dt, job)`` of ingest and aggregate whose latest version failed."""
    jobs = versions.where(F.col("job").isin("ingest", "aggregate"))
    latest = pick_per_key(jobs, ["dt", "job"], ["written_at_utc", "path"], latest=True)
    return latest.where(F.col("status") == "failed").select("dt", "job", "written_at_utc", "error")


def nested_results(parsed: DataFrame) -> DataFrame:
    """One row per successful pipeline version and nested job result."""
    d = F.col("doc")
    runs = parsed.where(
        F.col("parsed") & (_job_of_path(F.col("path")) == "pipeline") & (d["status"] == "success")
    )
    per_job = F.array(
        F.struct(F.lit("ingest").alias("job"), d["ingest"].alias("r")),
        F.struct(F.lit("aggregate").alias("job"), d["aggregate"].alias("r")),
    )
    return (
        runs.select(
            d["dt"].alias("dt"),
            F.try_to_timestamp(d["written_at_utc"]).alias("written_at_utc"),
            d["generated_raw"].alias("generated_raw"),
            d["downstream_force"].alias("forced"),
            F.explode(per_job).alias("x"),
        )
        .where(F.col("x.r").isNotNull())
        .select(
            "dt",
            "written_at_utc",
            F.col("x.job").alias("job"),
            F.col("x.r.status").alias("status"),
            F.col("x.r.raw").alias("raw"),
            F.col("x.r.valid").alias("valid"),
            F.col("x.r.dedup").alias("dedup"),
            F.col("x.r.dup_rate").alias("dup_rate"),
            F.col("x.r.elapsed_seconds").alias("elapsed_seconds"),
            "generated_raw",
            "forced",
        )
    )
