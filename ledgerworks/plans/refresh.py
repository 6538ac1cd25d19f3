"""Keeping derived tables current after later landings.

When new files land, or earlier files are replaced, only part of a derived
table changes. These jobs find the affected keys from the landings that
entered or left the current ledger and rewrite only those:

* the daily summary is rewritten for the changed dates only (dates left with
  no rows disappear) and switched atomically as a new table version;
* the partitioned segment totals are rewritten for the changed countries
  only, with dynamic partition overwrite; other countries' files are not
  touched, and country/segment partitions left without rows are dropped.

It also registers the landed raw folder as a catalog table and reports the
column types the landed text supports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerworks.operators import aggregates as agg
from ledgerworks.operators import cleaning
from ledgerworks.operators.column_types import merged, per_column, type_history, type_of
from ledgerworks.plans.staging import StagingTables
from ledgerworks.session import broadcast_if_small, fresh_path, fresh_table_name, stored
from ledgerworks.sinks.parquet import replace_table_files
from ledgerworks.sinks.raw import land_raw_ledger
from ledgerworks.sources.ledger import EXPECTED_HEADER, LEDGER_FIELDS, read_table

SEGMENT_PARTITIONS = ["Country", "Segment"]


def changed_landings(old_current: DataFrame, new_current: DataFrame) -> DataFrame:
    """``file_id`` of landings that entered or left the current ledger."""
    old_ids = old_current.select("file_id").distinct()
    new_ids = new_current.select("file_id").distinct()
    return (old_ids.join(new_ids, "file_id", "left_anti")
            .unionByName(new_ids.join(old_ids, "file_id", "left_anti")))


def keys_of_landings(lines: DataFrame, landings: DataFrame, key) -> DataFrame:
    """Distinct values of ``key`` over the lines of the given landings."""
    return (lines.join(broadcast_if_small(landings), "file_id", "left_semi")
            .select(key.alias("key")).distinct())


def refresh_daily_summary(spark: SparkSession, area: StagingTables, changed_dates: DataFrame,
                          date: str = "date", category: str = "product",
                          amount: str = "sales") -> DataFrame:
    """Rewrite the summary rows of ``changed_dates`` from staging; keep all others.

    Dates are matched null-safely, so the null-date group refreshes too. The
    recomputation reads only staging rows of the changed dates.
    """
    summary_name = area.name(area.summary)
    dates = broadcast_if_small(changed_dates.select(F.col("key").alias("_d")).distinct())
    staging = spark.table(area.name(area.staging))
    touched = staging.join(dates, staging[date].eqNullSafe(dates["_d"]), "left_semi")
    fresh = agg.daily_summary(touched, date, category, amount)
    current = spark.table(summary_name)
    kept = current.join(dates, current["transaction_date"].eqNullSafe(dates["_d"]), "left_anti")
    return replace_table_files(spark, kept.unionByName(fresh), summary_name,
                               f"{area.root}/summary_versions")


def register_partitioned_totals(spark: SparkSession, table: str, path: str) -> None:
    """Register a country/segment-partitioned totals folder as a catalog table."""
    spark.catalog.createTable(table, path=path, source="parquet")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def refresh_segment_totals(spark: SparkSession, table: str, current: DataFrame,
                           changed_countries: DataFrame) -> DataFrame:
    """Recompute segment totals of the changed countries and overwrite only their partitions.

    Partitions of other countries are not rewritten. Country/segment
    partitions of a changed country that no longer have rows are dropped
    from the table.
    """
    countries = broadcast_if_small(changed_countries.select(F.col("key").alias("_c")).distinct())
    touched = current.join(countries, current["country"] == countries["_c"], "left_semi")
    totals = stored(agg.segment_totals(cleaning.clean_ledger(touched)), "refreshed_totals")
    before = _partitions(spark.table(table).join(countries, F.coalesce("Country", F.lit("")) == countries["_c"], "left_semi"))
    key = "spark.sql.sources.partitionOverwriteMode"
    previous_mode = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        totals.select("Product", "TotalSales", "TotalProfit", *SEGMENT_PARTITIONS).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous_mode)
    vanished = before - _partitions(totals)
    if vanished:
        specs = ", ".join(
            f"PARTITION (Country={_sql_text(c)}, Segment={_sql_text(s)})" for c, s in sorted(vanished)
        )
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(table)
    keys = [F.coalesce(k, F.lit("")).alias(k) for k in SEGMENT_PARTITIONS]
    return spark.table(table).select(*keys, "Product", "TotalSales", "TotalProfit")


def _partitions(totals: DataFrame) -> set[tuple[str, str]]:
    """Country and segment of each partition; a partition named like null holds the empty text."""
    return {(r[0] or "", r[1] or "") for r in totals.select(*SEGMENT_PARTITIONS).distinct().collect()}


def _sql_text(value: str) -> str:
    """A SQL literal for a partition value; the empty text is stored like null."""
    return "null" if not value else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _header_key(c):
    return F.lower(F.regexp_replace(F.trim(c), "_", " "))


def landed_column_types(current: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per ledger column: canonical name, position, inferred type, landings lacking it.

    The type is the narrowest of int, double, date and string that every
    non-null value as written fits; a column that is entirely null is string.
    All columns are judged in one aggregate over the lines.
    """
    types = per_column(current.agg(*merged())).select("position", F.coalesce(type_of(F.col("bits")), F.lit("string")).alias("inferred_type"))
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADER])
    landings = landed_files.join(current.select("file_id").distinct(), "file_id", "left_semi")
    headers = landings.select(
        F.transform(F.split("header_line", ","), lambda x: _header_key(x)).alias("names")
    )
    missing = headers.select(F.posexplode(expected).alias("p0", "h"), "names").where(
        ~F.array_contains(F.col("names"), _header_key(F.col("h")))
    ).groupBy((F.col("p0") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("files_missing")
    )
    names = F.element_at(F.array(*[F.lit(h.lower()) for h in EXPECTED_HEADER]), F.col("position"))
    return types.join(missing, "position", "left").select(
        "position", names.alias("column_name"), "inferred_type",
        F.coalesce("files_missing", F.lit(0)).cast("long").alias("files_missing"),
    )


def register_landed_table(spark: SparkSession, table: str, raw_dir: str, types: dict[str, str]) -> DataFrame:
    """Register (or refresh) a catalog table over the landed raw folder.

    ``types`` gives each ledger field's type as discovered from the landed
    text; dates are read day first. A table whose columns or types differ is
    re-created; otherwise it is refreshed so newly landed files are seen.
    """
    options = {"header": "true", "dateFormat": "dd-MM-yyyy", "nullValue": "\u0001",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    columns = StructType.fromDDL(", ".join(f"`{c}` {types[c]}" for c in LEDGER_FIELDS) + ", source_file string")
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == columns:
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=raw_dir, source="csv", schema=columns, **options)
    return spark.table(table)


def registered_type_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the ledger's column types changed as files landed; registers the last types.

    The current ledger is landed as a raw folder, and a catalog table over it
    gets the types that all landings so far led to.
    """
    lines = read_table(spark, base_dir, "ledger_lines")
    history = stored(type_history(lines), "type_history")
    last = history.groupBy("column_name").agg(F.max_by("new_type", F.struct("landed_at", "file_id")).alias("type"))
    types = dict.fromkeys(LEDGER_FIELDS, "string") | {r["column_name"]: r["type"] for r in last.collect()}
    raw = fresh_path(spark, "raw")
    land_raw_ledger(lines, raw)
    register_landed_table(spark, fresh_table_name("registered_ledger"), raw, types)
    return history
