"""Data-quality jobs over the raw extracts: column profiles, repeated rows and keys,
and references that point to no dimension row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import SCHEMAS

c = F.col

QUALITY_TABLES = ("company", "contracts", "plans", "saas_fee_payments", "saas_monthly_fees", "profiles",
                  "sessions", "session_taxonomy", "app_actions", "daily_subscriptions", "portal_actions",
                  "business_charges")


# Column name of the records that count repeated rows (no real column starts with NUL).
_ROW = "\u0000row"


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, distinct non-NULL values, repeated rows and
    repeated first-column keys.

    One scan: equal rows are counted first (every field is compared exactly). Each different
    row then becomes one (column, value) record per column, with its number of copies, plus
    one record with its repeats. The records are added up per distinct (column, value) with
    a partial aggregation.
    """
    cols = df.columns
    first = cols[0]
    # Rows are spread before they are counted. A file's row group may hold millions of rows, all distinct
    # in some column, and the task that reads it would keep a record of each.
    copies = (df.select(F.struct(*[c(x) for x in cols]).alias("row")).repartition("row")
              .groupBy("row").agg(F.count(F.lit(1)).alias("n")))
    records = [F.struct(F.lit(x).alias("column"), c("row")[x].cast("string").alias("value"), c("n")) for x in cols]
    records.append(F.struct(F.lit(_ROW).alias("column"), F.lit(None).cast("string").alias("value"),
                            (c("n") - 1).alias("n")))
    per_value = (copies.select(F.inline(F.array(*records))).groupBy("column", "value")
                 .agg(F.sum("n").alias("n")))
    # Second step, still one chain: per column (and for the repeated rows) the counts,
    # then the two table-level figures spread over the table's few result rows.
    per_column = per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(c("value").isNull(), c("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(c("value").isNotNull(), c("n") - 1)), F.lit(0)).alias("_value_repeats"))
    per_table = Window.partitionBy("_t")
    out = (per_column.withColumn("_t", F.lit(table))
           .withColumn("dup_rows", F.max(F.when(c("column") == _ROW, c("rows"))).over(per_table))
           .withColumn("dup_keys", F.max(F.when(c("column") == first, c("_value_repeats"))).over(per_table))
           .where(c("column") != _ROW))
    # Every column has a row, also if the table is empty.
    every = df.sparkSession.range(1).select(F.explode(F.lit(cols)).alias("column"))
    figures = ["rows", "nulls", "distinct_values", "dup_rows", "dup_keys"]
    return every.join(out.drop("_t"), "column", "left").select(
        F.lit(table).alias("table"), "column",
        *(F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in figures))


def data_quality_report(tables, names=QUALITY_TABLES) -> DataFrame:
    """Column profiles of every raw table (see ``profile_table``)."""
    out = None
    for name in names:
        prof = profile_table(tables[name], name)
        out = prof if out is None else out.unionByName(prof)
    return out


def unfilled_first_columns(report: DataFrame) -> list[str]:
    """Tables whose first (identifying) column has NULLs, read from a quality report."""
    firsts = [(t, SCHEMAS[t].fields[0].name) for t in QUALITY_TABLES if t in SCHEMAS]
    cond = None
    for t, col in firsts:
        x = (c("table") == t) & (c("column") == col)
        cond = x if cond is None else cond | x
    bad = report.where(cond & (c("nulls") > 0)).select("table").distinct().collect()
    return sorted(r["table"] for r in bad)


def write_quality_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report as Parquet and fail the run when an identifying column has NULLs.

    The report is written first so the failing run still leaves its evidence.
    """
    report.write.mode("overwrite").parquet(path)
    written = report.sparkSession.read.parquet(path)
    bad = unfilled_first_columns(written)
    if bad:
        raise ValueError(f"identifying column has NULLs in: {', '.join(bad)} (report at {os.fspath(path)})")
    return written


def _profile_sql(names=QUALITY_TABLES) -> str:
    """DuckDB statement of the quality report over tables registered under their names."""
    parts = []
    for t in names:
        cols = SCHEMAS[t].names
        first = cols[0]
        stats = (f"(SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS dup_rows, "
                 f"count(\"{first}\") - count(DISTINCT \"{first}\") AS dup_keys FROM {t})")
        for x in cols:
            parts.append(f"SELECT '{t}' AS \"table\", '{x}' AS \"column\", count(*) AS \"rows\", "
                         f"count(*) - count(\"{x}\") AS nulls, count(DISTINCT \"{x}\") AS distinct_values, "
                         f"any_value(s.dup_rows) AS dup_rows, any_value(s.dup_keys) AS dup_keys "
                         f"FROM {t}, {stats} AS s")
    return "\nUNION ALL\n".join(parts)


# Rows, NULLs and distinct values of every column, repeated rows and repeated keys of every table.
DATA_QUALITY_SQL = _profile_sql()


# (table, column, dimension table, dimension key) pairs checked for orphan references.
REFERENCE_PAIRS = (
    ("sessions", "contract_id", "contracts", "id"),
    ("app_actions", "contract_id", "contracts", "id"),
    ("daily_subscriptions", "contract_id", "contracts", "id"),
    ("business_charges", "contract_id", "contracts", "id"),
    ("saas_fee_payments", "contract_id", "contracts", "id"),
    ("saas_monthly_fees", "contract_id", "contracts", "id"),
    ("sessions", "subscription_planId", "plans", "id"),
    ("app_actions", "plan_id", "plans", "id"),
    ("daily_subscriptions", "plan_id", "plans", "id"),
    ("sessions", "profileId", "profiles", "_id"),
    ("app_actions", "user_id", "profiles", "_id"),
    ("daily_subscriptions", "profile_id", "profiles", "_id"),
    ("contracts", "company_id", "company", "id"),
    ("business_charges", "company_id", "company", "id"),
)


def orphan_references(tables, pairs=REFERENCE_PAIRS) -> DataFrame:
    """Per (table, column): non-NULL references, those matching no dimension key, and the
    distinct such values.

    Each fact table is scanned once: its checked columns are unpivoted to
    (table, column, dimension, value) and counted per distinct value (partial
    aggregation absorbs a hot key), then one anti-join against all dimension keys
    (tagged by dimension) finds the orphans. Keys are compared as text, exactly.
    """
    spark = next(iter(tables[t] for t, _, _, _ in pairs)).sparkSession
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, dim, _ in pairs:
        by_table.setdefault(table, []).append((column, dim))
    values = None
    for table, cols in by_table.items():
        refs = F.inline(F.array(*[F.struct(F.lit(table).alias("table"), F.lit(col).alias("column"),
                                           F.lit(dim).alias("_dim"), c(col).cast("string").alias("_v"))
                                  for col, dim in cols]))
        part = tables[table].select(refs)
        values = part if values is None else values.unionByName(part)
    values = (values.where(c("_v").isNotNull()).groupBy("table", "column", "_dim", "_v")
              .agg(F.count(F.lit(1)).alias("_n")))
    keys = None
    for dim, key in sorted({(dim, key) for _, _, dim, key in pairs}):
        k = tables[dim].select(F.lit(dim).alias("_dim"), c(key).cast("string").alias("_v"))
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.where(c("_v").isNotNull()).distinct().withColumn("_known", F.lit(True))
    # A left join with a match marker (not an anti-join), so totals and orphans come out of
    # one aggregation over one scan of each fact table.
    marked = values.join(keys, ["_dim", "_v"], "left")
    orphan = c("_known").isNull()
    stats = marked.groupBy("table", "column").agg(
        F.sum("_n").alias("non_null"), F.sum(F.when(orphan, c("_n"))).alias("orphans"),
        F.count(F.when(orphan, F.lit(1))).alias("distinct_orphans"))
    listed = spark.createDataFrame([(t, col) for t, col, _, _ in pairs], "table string, column string")
    return (listed.join(stats, ["table", "column"], "left")
            .select("table", "column", *[F.coalesce(c(x), F.lit(0)).cast("long").alias(x)
                                         for x in ("non_null", "orphans", "distinct_orphans")]))
