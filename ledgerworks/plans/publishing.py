"""Jobs that publish the ledger: the audit of its lines, standard names and files for a warehouse.

Each job writes its result below the shared folder and leaves the landed
ledger as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.parse import fitting_total, ledger_amount
from ledgerworks.operators import aggregates as agg
from ledgerworks.operators import cleaning, typed
from ledgerworks.plans.ledger_reports import canonical_name_udf
from ledgerworks.session import broadcast_if_small, fresh_path, fresh_table_name, stored
from ledgerworks.sinks.parquet import replace_table_files
from ledgerworks.sources.ledger import LEDGER_FIELDS, current_lines, latest_landing_ids, load_current_ledger, read_table

# Fields that hold names, which people spell differently.
NAME_FIELDS = ["country", "segment", "product"]

# A CSV file with line breaks inside fields is read by one task, so files are kept small.
LINES_PER_FILE = 1_000_000
CSV_FORM = {"header": True, "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Per landing, how many lines were replaced, incomplete, repeats or counted, with their sales.

    Of equal complete lines in force, the one that landed first is counted.
    Only those lines are shuffled, to find the repeats; a landing's repeats are
    what its complete lines hold beyond the counted ones.
    """
    latest = latest_landing_ids(lines).withColumn("_latest", F.lit(True))
    kind = F.when(F.col("_latest").isNull(), "replaced").when(~cleaning.is_complete(), "incomplete").otherwise("complete")
    totals = {"lines": F.count(F.lit(1)), "sales": F.sum(ledger_amount("sales"))}
    landed = lines.join(broadcast_if_small(latest), "file_id", "left").groupBy("file_id", "source_file", kind.alias("kind")).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    # One fixed-width number orders landings by time, then id, so that equal lines combine without a sort.
    place = F.unix_micros("landed_at").cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)") + F.col("file_id")
    firsts = cleaning.drop_incomplete(current_lines(lines)).groupBy(*LEDGER_FIELDS).agg(F.min_by("file_id", place).alias("file_id"))
    counted = firsts.groupBy("file_id").agg(*[total.alias(f"_{name}") for name, total in totals.items()])

    def part(outcome, count, sales):
        return F.struct(F.lit(outcome).alias("outcome") if isinstance(outcome, str) else outcome.alias("outcome"), count.alias("lines"), sales.cast("decimal(38,2)").alias("sales"))

    some, amount = F.coalesce("_lines", F.lit(0)), F.coalesce("_sales", F.lit(0))
    split = F.array(part("counted", some, amount), part("repeat", F.col("lines") - some, F.col("sales") - amount))
    parts = F.when(F.col("kind") == "complete", split).otherwise(F.array(part(F.col("kind"), F.col("lines"), F.col("sales"))))
    outcomes = landed.join(counted, "file_id", "left").select("file_id", "source_file", F.inline(parts)).where("lines > 0")
    return outcomes.withColumn("sales", fitting_total(F.col("sales")))


def ledger_line_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write where every landed line ended up; fail if the counted sales are not those of the segment totals."""
    lines = read_table(spark, base_dir, "ledger_lines")
    audit = stored(line_outcomes(lines), "line_audit")
    counted = audit.where("outcome = 'counted'").agg(F.sum("sales")).first()[0]
    reported = agg.segment_totals(cleaning.clean_ledger(current_lines(lines))).agg(F.sum("TotalSales")).first()[0]
    if counted != reported:
        raise RuntimeError(f"counted lines sell {counted}, the segment totals {reported}")
    return audit


def standard_spellings(lines: DataFrame) -> DataFrame:
    """``field, written, standard, lines``: each written name and the standard spelling of that name.

    Spellings that differ only in case, white space or Unicode form are one
    name; its most frequent spelling is the standard, ties going to the smallest
    by code point. Lines are counted per written form first, so a frequent
    name is one row like any other.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("written")) for c in NAME_FIELDS])
    forms = lines.select(F.inline(pairs)).where("written is not null").groupBy("field", "written").agg(F.count(F.lit(1)).alias("lines"))
    named = forms.withColumn("name", canonical_name_udf()("written"))
    standard = named.groupBy("field", "name").agg(F.min_by("written", F.struct(-F.col("lines"), "written")).alias("standard"))
    return named.join(standard, ["field", "name"]).select("field", "written", "standard", "lines")


def with_standard_names(lines: DataFrame, spellings: DataFrame) -> DataFrame:
    """``lines`` with every name in its standard spelling; all else stays as written."""
    changes = spellings.where("written <> standard")
    columns = lines.columns
    for field in NAME_FIELDS:
        renamed = changes.where(F.col("field") == field).select(F.col("written").alias(field), F.col("standard").alias("_standard"))
        lines = lines.join(broadcast_if_small(renamed), field, "left").withColumn(field, F.coalesce("_standard", field)).drop("_standard")
    return lines.select(*columns)


def standard_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current ledger with one spelling per name, and the list of spellings beside it."""
    lines = load_current_ledger(spark, base_dir).select(*LEDGER_FIELDS, "file_id")
    return stored(with_standard_names(lines, stored(standard_spellings(lines), "spellings")), "standard_names")


def read_export(spark: SparkSession, path: str, decl: list[typed.StagingColumn]) -> DataFrame:
    """Exported files as text: an empty field is null, a quoted empty one the empty text."""
    schema = ", ".join(f"`{c.name}` string" for c in decl)
    return spark.read.options(**CSV_FORM, multiLine=True, nullValue="\u0001", maxCharsPerColumn=-1, mode="FAILFAST").csv(path, schema=schema)


def export_lines(spark: SparkSession, lines: DataFrame, decl: list[typed.StagingColumn], root: str, manifest: str) -> DataFrame:
    """Write the lines that convert to the staging types as CSV files below ``root``; return them as read back.

    Other lines go to a quarantine folder with their failing columns. The
    catalog table ``manifest`` names each file with its number of lines. It is
    switched once all files are written, so a load that follows it sees either
    the previous export or this one, whole.
    """
    run = f"{root}/{uuid.uuid4().hex}"
    typed.with_staging_conversion(lines, decl).write.parquet(f"{run}/converted")
    converted = spark.read.parquet(f"{run}/converted")
    typed.rejected_rows(converted).select(*lines.columns, "failed_columns").write.parquet(f"{run}/quarantine")
    texts = [
        (F.date_format(f"_staged_{c.name}", "dd-MM-yyyy") if c.data_type == "date" else F.col(f"_staged_{c.name}").cast("string")).alias(c.name)
        for c in decl
    ]
    accepted = converted.where(F.size("failed_columns") == 0).select(*texts)
    accepted.write.options(**CSV_FORM, maxRecordsPerFile=LINES_PER_FILE).csv(f"{run}/files")
    exported = read_export(spark, f"{run}/files", decl)
    files = exported.select(F.col("_metadata.file_path").alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    replace_table_files(spark, files, manifest, f"{root}/manifest")
    return exported


def warehouse_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the cleaned ledger as CSV files that the strict staging load accepts."""
    decl = typed.read_staging_declaration(read_table(spark, base_dir, "staging_columns"))
    clean = cleaning.clean_ledger(load_current_ledger(spark, base_dir))
    return export_lines(spark, clean, decl, fresh_path(spark, "warehouse_export"), fresh_table_name("export_manifest"))
