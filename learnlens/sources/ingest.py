"""Ingest: declared-schema reads, row validation, quarantine, deduplication.

Every raw table is checked against its declared schema from the file
footers before any data is read, so a missing or retyped column fails the
job at once. Valid rows are written per table for the later jobs; rejected
rows go to one quarantine table with the table name, the reason and the
row as JSON (tables have different columns).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.exprs import ACTIONS, ASSIGNMENT_ACTIONS
from learnlens.sources.tables import ACTIVITY_TABLES, SCHEMAS, load, table_format, table_path


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail unless the raw table has every declared column with its declared type.

    Parquet types come from the footers. CSV has only a header, so names are
    checked here and values are parsed strictly (FAILFAST) when read.
    """
    fmt = table_format(spark, data_dir, name)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(table_path(data_dir, name, "csv")).columns
        missing = [f.name for f in SCHEMAS[name] if f.name not in header]
        if missing:
            raise SchemaMismatch(f"{name}: columns {missing} are missing")
        return
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, name)).schema}
    for field in SCHEMAS[name]:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                                 f"expected {field.dataType.simpleString()}")


def reject_reason(name: str, df: DataFrame) -> Column:
    """First failed check of a row of table ``name``, NULL when the row is valid."""
    first = df.columns[0]
    checks: list[tuple[Column, str]] = [(F.col(first).isNull(), f"null_{first}")]
    if name == "action_logs":
        checks += [(F.col("timestamp").isNull(), "null_timestamp"),
                   (~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), "unknown_action")]
    if name in ("unit_test_scores", "training_unit_test_scores"):
        checks += [(~F.coalesce(F.col("score").isin(0, 1), F.lit(False)), "invalid_score")]
    if name == "assignment_relationships":
        checks += [(F.col("in_unit_assignment_log_id").isNull(), "null_in_unit_assignment_log_id")]
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return reason


def ingest_activity_tables(spark: SparkSession, data_dir: str, out_dir: str,
                           tables=ACTIVITY_TABLES) -> DataFrame:
    """Validate, write and count every raw table; returns per-table row counts.

    Writes ``<out>/tables/<name>`` (kept rows, unchanged, repeats included)
    and ``<out>/quarantine`` (table_name, reason, row JSON).
    """
    for name in tables:
        check_schema(spark, data_dir, name)
    counts = []
    for name in tables:
        df = load(spark, data_dir, name)
        flagged = df.withColumn("_reason", reject_reason(name, df))
        kept_path = os.path.join(out_dir, "tables", name)
        flagged.where(F.col("_reason").isNull()).drop("_reason").write.parquet(kept_path)
        (flagged.where(F.col("_reason").isNotNull())
         .select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                 F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
         .write.mode("append").parquet(os.path.join(out_dir, "quarantine")))
        counts.append(df.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name.lower()).alias("table_name"), "rows_read"))
    read = counts[0]
    for c in counts[1:]:
        read = read.unionByName(c)
    kept = None
    for name in tables:
        k = spark.read.parquet(os.path.join(out_dir, "tables", name)).agg(
            F.count(F.lit(1)).alias("rows_kept")).select(F.lit(name.lower()).alias("table_name"), "rows_kept")
        kept = k if kept is None else kept.unionByName(k)
    out = read.join(kept, "table_name")
    return out.select("table_name", F.col("rows_read").cast("bigint"), F.col("rows_kept").cast("bigint"),
                      (F.col("rows_read") - F.col("rows_kept")).cast("bigint").alias("rows_rejected"))


def quarantine_action_rows(logs: DataFrame, assignments: DataFrame, rels: DataFrame) -> DataFrame:
    """Action-log rows later jobs must not trust, with the first failing check."""
    known = (assignments.select(F.col("assignment_log_id").alias("k"))
             .unionByName(rels.select(F.col("in_unit_assignment_log_id").alias("k")))
             .where(F.col("k").isNotNull()).distinct().withColumn("known", F.lit(True)))
    j = logs.join(known, logs["assignment_log_id"] == known["k"], "left")
    a = F.col("action")
    reason = (F.when(~F.coalesce(a.isin(*ACTIONS), F.lit(False)), F.lit("unknown_action"))
              .when(~a.isin(*ASSIGNMENT_ACTIONS) & F.col("problem_id").isNull(), F.lit("missing_problem"))
              .when(F.col("known").isNull(), F.lit("unknown_assignment")))
    return j.select(*[logs[c] for c in logs.columns], reason.alias("reason")).where(
        F.col("reason").isNotNull())


def dedupe_action_logs(logs: DataFrame) -> DataFrame:
    """Each distinct log row once (NULLs equal to NULLs), all columns unchanged."""
    return logs.distinct()
