"""Reading the landed ledger: tables, current landings and raw CSV files.

A ledger line arrives with its landing (``file_id``, ``source_file``,
``landed_at``). A file name may land more than once; the raw folder then holds
only its latest copy. "Current" lines are those of each file name's latest
landing, which is what every downstream report is computed over.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerworks.functions.parse import utc_day
from ledgerworks.session import broadcast_if_small, listing_in_few_tasks, stored

# The 17 fields of a ledger line, in file order.
LEDGER_FIELDS = [
    "id", "segment", "country", "product", "discount_band", "units_sold",
    "manufacturing_price", "sale_price", "gross_sales", "discounts", "sales",
    "cogs", "profit", "date", "month_number", "month_name", "year",
]

# The header a ledger file is expected to carry, in file order.
EXPECTED_HEADER = [
    "ID", "Segment", "Country", "Product", "Discount Band", "Units Sold",
    "Manufacturing Price", "Sale Price", "Gross Sales", "Discounts", "Sales",
    "COGS", "Profit", "Date", "Month Number", "Month Name", "Year",
]

RAW_LEDGER_SCHEMA = StructType([StructField(c, StringType()) for c in LEDGER_FIELDS])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def landing_per_file(lines: DataFrame, latest: bool = True) -> DataFrame:
    """``(source_file, file_id)`` of each file name's latest (or first) landing.

    Latest means largest ``landed_at``, ties going to the largest ``file_id``;
    first means smallest time, then smallest id. Both steps are hash
    aggregates over fixed-width values, combined map-side: the lines are
    first reduced to one row per file name and landing time (the extreme id
    at that time), then the landing time orders one row per landing. A file
    holding most lines therefore costs no more than any other, and no step
    sorts the lines. (An extremum over a ``(time, id)`` struct would also
    express the ordering, but it runs as a sort aggregate over every line.)
    """
    pick, pick_by = (F.max, F.max_by) if latest else (F.min, F.min_by)
    per_time = lines.groupBy("source_file", "landed_at").agg(pick("file_id").alias("file_id"))
    return per_time.groupBy("source_file").agg(pick_by("file_id", "landed_at").alias("file_id"))


def months_in_force(lines: DataFrame) -> DataFrame:
    """``file_id, from_month, before_month`` of the landings that were current when some month ended.

    A landing is current from the end of its UTC month until the month in which
    its file name lands again; ``before_month`` is null for the latest one.
    """
    landings = lines.groupBy("source_file", "landed_at", "file_id").agg(F.trunc(utc_day("landed_at"), "month").alias("from_month"))
    order = Window.partitionBy("source_file").orderBy("landed_at", "file_id")
    spans = landings.withColumn("before_month", F.lead("from_month").over(order))
    return spans.where(F.col("before_month").isNull() | (F.col("before_month") > F.col("from_month"))).select("file_id", "from_month", "before_month")


def latest_landing_ids(lines: DataFrame) -> DataFrame:
    """``file_id`` of each file name's latest line-bearing landing."""
    return landing_per_file(lines, latest=True).select("file_id")


def first_landing_ids(lines: DataFrame) -> DataFrame:
    """``file_id`` of each file name's first landing (smallest time, then id)."""
    return landing_per_file(lines, latest=False).select("file_id")


def lines_of_landings(lines: DataFrame, landing_ids: DataFrame) -> DataFrame:
    """Lines whose ``file_id`` is among ``landing_ids``.

    The landing list has one row per file name; it is broadcast when its size
    is checked to be small, so the ledger itself is never shuffled for this
    filter even when one file holds a large share of the lines.
    """
    return lines.join(broadcast_if_small(landing_ids), "file_id", "left_semi")


def current_lines(lines: DataFrame) -> DataFrame:
    """The ledger as the raw folder holds it: each file name's latest landing."""
    return lines_of_landings(lines, latest_landing_ids(lines))


def load_current_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines of the ``ledger_lines`` table under ``base_dir``."""
    return current_lines(read_table(spark, base_dir, "ledger_lines"))


def _header_key(name: Column) -> Column:
    """A header name without case, with underscores as spaces and no outer spaces."""
    return F.trim(F.lower(F.translate(name, "_", " ")))


def file_headers(lines: DataFrame) -> DataFrame:
    """``file, header, width, positions, doubled`` for each file with lines among ``lines``, text as read from files.

    ``positions`` says where each ledger column stands in the file's header,
    counted from 1, and 0 where it is absent; ``doubled`` whether two names
    mean the same column. Small files are read many to a task, since a task
    for each would cost far more than reading them through.
    """

    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = header = None
        for batch in batches:
            files, values = batch.column(0), batch.column(1)
            changes = np.flatnonzero(pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)) + 1
            found = []
            for start, end in pairwise([0, *changes.tolist(), len(batch)] if len(batch) else []):
                if files[start].as_py() != file:
                    file, header = files[start].as_py(), None
                if header is None:
                    header = next((line for i in range(start, end) if (line := values[i].as_py()).strip()), None)
                    if header is not None:
                        found.append({"file": file, "header": header, "names": next(csv.reader([header.lstrip("\ufeff")]))})
            if found:
                yield pa.RecordBatch.from_pylist(found)

    keys = F.transform("names", _header_key)
    expected = F.array(*[F.lit(h.lower()) for h in EXPECTED_HEADER])
    starts = lines.where(F.col("_metadata.file_block_start") == 0).select("_metadata.file_path", "value")
    return stored(
        starts.mapInArrow(first_lines, "file string, header string, names array<string>").select(
            "file", "header", F.size("names").alias("width"),
            F.transform(expected, lambda e: F.array_position(keys, e).cast("int")).alias("positions"),
            F.exists(expected, lambda e: F.size(F.filter(keys, lambda k: k == e)) > 1).alias("doubled"),
        ),
        "file_headers",
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed ledger CSV files read by header, every field as text.

    Files may order, spell or leave out columns differently. All of them are
    read in one scan that takes each line's fields from where its file's own
    header has them; names are compared without case, spaces and underscores
    counting alike. A column that a file lacks is null; one that all files lack
    and those that are no ledger columns are left out; folders named
    ``key=value`` add a column. A file without a ledger header or with two names
    for one column is an error, and so is a line with more or fewer fields than
    its header.

    Padding is kept, an empty unquoted field is null and a quoted empty field
    is the empty text, so a landed file reads back exactly as written. A line
    equal to its file's header is a header.
    """
    with listing_in_few_tasks(spark):
        lines = spark.read.text(path)
    headers = file_headers(lines)
    absent = F.forall("positions", lambda p: p == 0)
    present = [F.max(F.col("positions")[i]) for i in range(len(LEDGER_FIELDS))]
    widest, no_header, doubled, *present = headers.agg(
        F.coalesce(F.max("width"), F.lit(0)), F.min(F.when(absent, F.col("file"))), F.min(F.when(F.col("doubled"), F.col("file"))), *present
    ).first()
    if no_header:
        raise ValueError(f"{no_header} has no ledger header")
    if doubled:
        raise ValueError(f"columns collide in the header of {doubled}")

    keys = [c for c in lines.columns if c != "value"]
    # A mark behind the last field shows whether a line has as many fields as its header.
    end = "\u0002"
    parsed = F.from_csv(F.concat("value", F.lit("," + end)), ", ".join(f"c{i} string" for i in range(widest + 1)), {
        "nullValue": "\u0001", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1",
    })
    placed = (
        lines.select(*keys, "value", F.col("_metadata.file_path").alias("_file"))
        .join(broadcast_if_small(headers), F.col("_file") == F.col("file"))
        .where((F.col("value") != F.col("header")) & (F.trim("value") != ""))
        .withColumn("_line", parsed)
        .withColumn("_all", F.array(*[F.col(f"_line.c{i}") for i in range(widest + 1)]))
    )
    other_width = F.raise_error(F.concat(F.lit("a line has other fields than the header of "), "file")).cast("array<string>")
    checked = placed.withColumn("_fields", F.when(F.col("_all")[F.col("width")] == end, F.col("_all")).otherwise(other_width))
    at = {name: F.col("positions")[i] for i, name in enumerate(LEDGER_FIELDS) if present[i] != 0}
    fields = [F.when(p > 0, F.col("_fields")[p - 1]).alias(name) for name, p in at.items()]
    # A line becomes one generated row, so that later filters do not parse it once more.
    return checked.select(*[k for k in keys if k not in LEDGER_FIELDS], F.inline(F.array(F.struct(*fields))))
