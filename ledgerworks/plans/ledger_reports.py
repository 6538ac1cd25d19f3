"""Reports over the landed ledger.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the
Parquet tables ``ledger_lines`` and ``landed_files``, and returns a lazy
DataFrame. They build on three shared inputs: the current lines (each file
name's latest landing), the typed readings of their text, and the cleaned
ledger (incomplete lines dropped, exact repeats removed).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.functions.parse import (
    ledger_amount, ledger_margin, ledger_total, parse_amount, parse_day_first_date, parse_units, round_ratio,
    rounded_quotient, utc_day,
)
from ledgerworks.operators import aggregates as agg
from ledgerworks.operators import cleaning, ledger_checks, typed
from ledgerworks.operators.medians import exact_medians
from ledgerworks.session import broadcast_if_small, stored
from ledgerworks.sources.ledger import (
    EXPECTED_HEADER, LEDGER_FIELDS, load_current_ledger, read_table,
)

# The five standard customer segments, as written in the ledger.
STANDARD_SEGMENTS = ["Consumer", "Corporate", "Home Office", "Small Business", "Government"]

# Lowest discount rate of each band in percent; a band ends where the next one starts.
DISCOUNT_BANDS = {"None": 0, "Low": 1, "Medium": 10, "High": 20}


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_ledger(load_current_ledger(spark, base_dir))


def current_ledger_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of each file name's latest landing, repeats kept."""
    return load_current_ledger(spark, base_dir)


def typed_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current ledger with every field in its type, unreadable values null."""
    return typed.typed_ledger(load_current_ledger(spark, base_dir))


def parse_ledger_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current line's day-first date text and the date it denotes."""
    return load_current_ledger(spark, base_dir).select(
        "file_id", "id", F.col("date").alias("date_text"), parse_day_first_date("date").alias("date")
    )


def incomplete_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines the cleaning drops, with the missing field names."""
    return ledger_checks.missing_required(load_current_ledger(spark, base_dir))


def duplicate_row_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of current lines equal on all 17 fields that occur at least twice."""
    return (
        load_current_ledger(spark, base_dir)
        .groupBy(*LEDGER_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def distinct_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current ledger with exact repeats removed."""
    return cleaning.drop_duplicate_rows(load_current_ledger(spark, base_dir))


def conflicting_ledger_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids carried by current lines that differ in some field."""
    return (
        load_current_ledger(spark, base_dir)
        .groupBy("id")
        .agg(
            F.count_distinct(F.struct(*LEDGER_FIELDS)).alias("variants"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("file_id").alias("files"),
        )
        .where(F.col("variants") >= 2)
    )


def loss_making_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned lines whose profit is zero, negative or missing; amounts of over 12 digits are shown as null."""
    profit = ledger_amount("profit")
    return (
        _clean(spark, base_dir)
        .where(F.coalesce(profit <= 0, F.lit(True)))
        .select(
            "id", "country", "segment", "product",
            parse_amount("sales").alias("sales"), parse_amount("profit").alias("profit"),
            F.when(profit.isNull(), "missing").when(profit == 0, "zero").otherwise("negative")
            .alias("reason"),
        )
    )


def profit_margin_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current line's profit margin rounded half away from zero to 4 places.

    Amounts of over 12 digits are shown as null; their margin still counts them.
    """
    sales, profit = parse_amount("sales"), parse_amount("profit")
    return load_current_ledger(spark, base_dir).select(
        "file_id", "id", sales.alias("sales"), profit.alias("profit"),
        ledger_margin("profit", "sales").try_cast("decimal(18,4)").alias("margin"),
    )


def amount_identity_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines whose amounts break the ledger's arithmetic identities."""
    return ledger_checks.identity_violations(load_current_ledger(spark, base_dir))


def month_field_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines whose month number, name or year disagree with the date."""
    return ledger_checks.month_mismatches(load_current_ledger(spark, base_dir))


def segment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and profit per country, segment and product of the cleaned ledger."""
    return agg.segment_totals(_clean(spark, base_dir))


def clean_product_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product summary over the cleaned ledger."""
    return agg.product_profit_summary(_clean(spark, base_dir))


def ledger_grand_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of totals and mean profit over every current line."""
    return agg.grand_totals(load_current_ledger(spark, base_dir))


def avg_profit_margin_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain mean of rounded row margins per country, segment and product."""
    return (
        _clean(spark, base_dir)
        .groupBy(F.col("country").alias("Country"), F.col("segment").alias("Segment"),
                 F.col("product").alias("Product"))
        .agg(agg.mean_of(ledger_margin("profit", "sales")).alias("AvgProfitMargin"),
             F.count(F.lit(1)).alias("rows"))
    )


def _dated_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    d = parse_day_first_date("date")
    return (
        _clean(spark, base_dir)
        .withColumn("_date", d)
        .where(F.col("_date").isNotNull())
        .withColumns({"year": F.year("_date"), "month": F.month("_date")})
    )


def monthly_sales_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, sales and profit per country and calendar month of the date."""
    return (
        _dated_clean(spark, base_dir)
        .groupBy("country", "year", "month")
        .agg(F.count(F.lit(1)).alias("lines"),
             ledger_total("sales").alias("total_sales"),
             ledger_total("profit").alias("total_profit"))
    )


def _monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        _dated_clean(spark, base_dir)
        .groupBy("country", "year", "month")
        .agg(ledger_total("sales").alias("month_sales"))
    )


def country_running_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales per country and their running total in calendar order.

    The window runs over the monthly aggregate (one row per country and
    month), so its partitions are bounded by the calendar, not the data.
    """
    w = (Window.partitionBy("country").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _monthly_sales(spark, base_dir).withColumn(
        "running_sales", F.sum("month_sales").over(w).cast("decimal(24,2)")
    )


def sales_growth_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month change of sales per country.

    The previous value is the country's preceding monthly row when it is the
    calendar month just before; a month without lines gives no previous
    value. The window runs over the monthly aggregate, bounded by the
    calendar.
    """
    monthly = _monthly_sales(spark, base_dir).withColumn(
        "idx", F.col("year") * 12 + F.col("month") - 1
    )
    w = Window.partitionBy("country").orderBy("idx")
    prev = F.when(F.lag("idx").over(w) == F.col("idx") - 1, F.lag("month_sales").over(w))
    return monthly.withColumn("previous_sales", prev).select(
        "country", "year", "month", "month_sales", "previous_sales",
        round_ratio(F.col("month_sales") - F.col("previous_sales"), F.col("previous_sales"))
        .alias("growth"),
    )


def aggregate_by_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product job's aggregate step with caller-chosen keys and aggregates."""
    return agg.aggregate_by_spec(
        typed.typed_ledger(load_current_ledger(spark, base_dir)),
        ["segment"],
        [("units_sold", "sum"), ("sale_price", "min"), ("sale_price", "max"),
         ("profit", "avg"), ("profit", "sum"), ("id", "count")],
    )


def product_totals_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncleaned product totals against the cleaned segment totals."""
    current = load_current_ledger(spark, base_dir)
    raw = current.groupBy("country", "product").agg(ledger_total("sales").alias("raw_sales"))
    clean = (
        agg.segment_totals(cleaning.clean_ledger(current))
        .groupBy(F.col("Country").alias("country"), F.col("Product").alias("product"))
        .agg(F.sum("TotalSales").alias("clean_sales"))
    )
    joined = raw.join(
        clean,
        raw["country"].eqNullSafe(clean["country"]) & raw["product"].eqNullSafe(clean["product"]),
        "full",
    )
    return joined.select(
        F.coalesce(raw["country"], clean["country"]).alias("country"),
        F.coalesce(raw["product"], clean["product"]).alias("product"),
        F.col("raw_sales").cast("decimal(22,2)").alias("raw_sales"),
        F.col("clean_sales").cast("decimal(22,2)").alias("clean_sales"),
        (F.coalesce("raw_sales", F.lit(0)) - F.coalesce("clean_sales", F.lit(0)))
        .cast("decimal(23,2)").alias("difference"),
    )


def segment_rollup_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per country, segment and product with all rollup subtotals."""
    return agg.rollup_totals(_clean(spark, base_dir))


def segment_totals_by_landing_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment totals split by the month their lines landed, with running totals.

    Each cleaned line (incomplete lines dropped, one of each set of equal
    lines) belongs to the UTC month of the earliest landing among its current
    copies. Per country, segment, product and landing month the report gives
    the sales and profit that month's landings added, and the totals as they
    stood at the end of that month; the last month's totals are the segment
    totals. Equal lines are combined with the earliest landing time in one
    hash aggregate; the running sums are a window over the monthly aggregate,
    one row per group and month, so a group holding most lines is no larger
    there than any other.
    """
    lines = (
        cleaning.drop_incomplete(load_current_ledger(spark, base_dir))
        .groupBy(*LEDGER_FIELDS)
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    monthly = (
        lines.groupBy(
            F.trunc(utc_day("first_landed_at"), "month").alias("landing_month"),
            F.col("country").alias("Country"),
            F.col("segment").alias("Segment"),
            F.col("product").alias("Product"),
        )
        .agg(ledger_total("sales").alias("MonthSales"),
             ledger_total("profit").alias("MonthProfit"))
    )
    w = (Window.partitionBy("Country", "Segment", "Product").orderBy("landing_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumns({
        "TotalSales": F.sum("MonthSales").over(w).cast("decimal(22,2)"),
        "TotalProfit": F.sum("MonthProfit").over(w).cast("decimal(22,2)"),
    })


def expected_month_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each month's sales will come to once late files are in.

    A month's sales so far are raised by the growth that earlier months showed
    at the same age. Lines are totalled per month of their date and month of
    landing first; all that follows works on those totals, whose number is
    bounded by the calendar.
    """
    def month_number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    lines = (
        cleaning.drop_incomplete(load_current_ledger(spark, base_dir))
        .groupBy(*LEDGER_FIELDS)
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    totals = stored(
        lines.groupBy(month_number(parse_day_first_date("date")).alias("m"), month_number(utc_day("first_landed_at")).alias("landed"))
        .agg(ledger_total("sales").alias("sales")),
        "landed_months",
    )
    first, last = totals.agg(F.min("landed"), F.max("landed")).first()
    months = spark.range(first or 0, (last or -1) + 1).select(F.col("id").cast("int").alias("m"))
    added = totals.groupBy("m", F.greatest(F.col("landed") - F.col("m"), F.lit(0)).alias("age")).agg(F.sum("sales").alias("sales"))
    by_age = Window.partitionBy("m").orderBy("age")
    received = (
        months.select("m", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("m"))).alias("age"))
        .join(added, ["m", "age"], "left")
        .withColumn("received", F.sum(F.coalesce("sales", F.lit(0))).over(by_age))
        .withColumn("next", F.lead("received").over(by_age))
    )
    now, later = F.sum("received"), F.sum("next")
    growth = received.where("next is not null").groupBy("age").agg(
        F.when(now == 0, 1.0).otherwise(later.cast("double") / F.nullif(now.cast("double"), F.lit(0.0))).alias("growth")
    )
    ahead = growth.select(F.explode(F.sequence(F.lit(0), "age")).alias("age"), "growth").groupBy("age").agg(F.product("growth").alias("factor"))
    latest = received.where(F.col("age") == F.lit(last) - F.col("m")).join(ahead, "age", "left")
    return latest.select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        F.col("received").cast("decimal(22,2)").alias("received_sales"),
        (F.col("received").cast("double") * F.coalesce("factor", F.lit(1.0))).alias("expected_sales"),
    )


def top_products_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most profitable products of each country, ties kept.

    Ranked over the (country, product) aggregate, so each window partition
    holds one row per product, never the country's lines.
    """
    totals = (
        _clean(spark, base_dir)
        .groupBy("country", "product")
        .agg(ledger_total("profit").alias("total_profit"))
        .where(F.col("total_profit").isNotNull())
    )
    w = Window.partitionBy("country").orderBy(F.col("total_profit").desc())
    return (
        totals.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= 3)
    )


def discount_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, gross sales, discounts and effective rate per discount band."""
    return (
        _clean(spark, base_dir)
        .groupBy("discount_band")
        .agg(F.count(F.lit(1)).alias("lines"),
             ledger_total("gross_sales").alias("gross_sales"),
             ledger_total("discounts").alias("discounts"))
        .withColumn("discount_rate", round_ratio(F.col("discounts"), F.col("gross_sales")))
    )


def segment_share_of_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each segment's share of its country's sales."""
    seg = (
        _clean(spark, base_dir)
        .groupBy("country", "segment")
        .agg(ledger_total("sales").alias("segment_sales"))
    )
    w = Window.partitionBy("country")
    return (
        seg.withColumn("country_sales", F.sum("segment_sales").over(w).cast("decimal(22,2)"))
        .withColumn("share", round_ratio(F.col("segment_sales"), F.col("country_sales")))
    )


def segment_sales_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per country with one column per standard segment."""
    cols = [
        ledger_total(F.when(F.col("segment") == s, F.col("sales"))).alias(s.lower().replace(" ", "_"))
        for s in STANDARD_SEGMENTS
    ]
    other = ledger_total(F.when(~F.col("segment").isin(*STANDARD_SEGMENTS), F.col("sales"))).alias("other_sales")
    return (
        _clean(spark, base_dir)
        .groupBy("country")
        .agg(*cols, other, ledger_total("sales").alias("total_sales"))
    )


def late_ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines dated more than 90 days before their file landed."""
    d = parse_day_first_date("date")
    lines = load_current_ledger(spark, base_dir).withColumn("date", d)
    days = F.datediff(utc_day("landed_at"), F.col("date"))
    return (
        lines.withColumn("days_late", days.cast("int"))
        .where(F.col("days_late") > 90)
        .select("id", "source_file", "file_id", "date", "landed_at", "days_late")
    )


def latest_line_per_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert by id over all landings: each id keeps its latest landing's line.

    One aggregation does it: the minimum of (newest landing first, then the
    line's fields in order) picks the latest landing and, within it, the
    smallest line. It combines map-side, so an id on many lines is cheap.
    """
    lines = read_table(spark, base_dir, "ledger_lines")
    key = F.struct(
        (-F.unix_micros("landed_at")).alias("t"), (-F.col("file_id")).alias("f"),
        *[F.col(c) for c in LEDGER_FIELDS],
    )
    best = lines.groupBy("id").agg(
        F.min(key).alias("best"), F.count_distinct("file_id").alias("versions")
    )
    return best.select(
        *[F.col(f"best.{c}").alias(c) for c in LEDGER_FIELDS],
        (-F.col("best.f")).alias("file_id"), "versions",
    )


def ledger_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each transaction with the time it was valid.

    All landings are applied in order as upserts by id. A landing's smallest
    line for an id counts, and it starts a new version if it differs from the
    id's line before it. Lines are reduced to one per id and landing first, so
    the ordered part sees at most as many rows of an id as files hold it.
    """
    line = F.struct(*[F.col(c) for c in LEDGER_FIELDS if c != "id"])
    upserts = read_table(spark, base_dir, "ledger_lines").groupBy("id", "landed_at", "file_id").agg(F.min(line).alias("line"))
    order = Window.partitionBy("id").orderBy("landed_at", "file_id")
    changes = upserts.withColumn("before", F.lag("line").over(order)).where(~F.col("line").eqNullSafe(F.col("before")))
    versions = changes.withColumns({
        "version": F.row_number().over(order).cast("long"), "valid_to": F.lead("landed_at").over(order),
    })
    return versions.select("id", "version", "line.*", "file_id", F.col("landed_at").alias("valid_from"), "valid_to")


def approx_margin_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the row margin per segment (rank error under 1%)."""
    sales = ledger_amount("sales").cast("double")
    profit = ledger_amount("profit").cast("double")
    m = (
        _clean(spark, base_dir)
        .select("segment", F.when(sales != 0, profit / sales).alias("margin"))
        .where(F.col("margin").isNotNull())
    )
    q = F.percentile_approx("margin", [0.25, 0.5, 0.75], 10000)
    return (
        m.groupBy("segment").agg(F.count(F.lit(1)).alias("margins"), q.alias("q"))
        .select("segment", "margins", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"))
    )


def canonical_name_udf():
    """Vectorised UDF: NFC form, trimmed, inner white space collapsed, lower-cased.

    The function is built here, not at module level, so it is shipped to the
    Python workers by value and needs no installed package there.
    """
    def canonical(names: pd.Series) -> pd.Series:
        import unicodedata as ud
        return names.map(
            lambda s: None if s is None else " ".join(ud.normalize("NFC", s).split()).lower()
        )

    return F.pandas_udf(canonical, "string")


def country_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Written forms of country names that denote the same country.

    Unicode normalisation has no built-in Spark function, so a vectorised
    UDF canonicalises only the distinct written forms after the lines have
    been counted per form.
    """
    forms = (
        load_current_ledger(spark, base_dir)
        .where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("variant"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("canonical", canonical_name_udf()("variant"))
    )
    w = Window.partitionBy("canonical")
    return (
        forms.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") >= 2)
        .select("variant", "canonical", "lines", "variants")
    )


def approx_distinct_ids_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact line count and approximate distinct ids per country (about 2% error)."""
    return (
        load_current_ledger(spark, base_dir)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.approx_count_distinct("id", 0.02).cast("double").alias("distinct_ids"))
    )


def cross_file_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines found in more than one current file."""
    return (
        load_current_ledger(spark, base_dir)
        .groupBy(*LEDGER_FIELDS)
        .agg(F.count_distinct("source_file").alias("files"),
             F.count(F.lit(1)).alias("occurrences"),
             F.min("source_file").alias("first_file"),
             F.max("source_file").alias("last_file"))
        .where(F.col("files") >= 2)
        .select("id", "files", "occurrences", "first_file", "last_file")
    )


def product_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned lines whose sale price is far from their product's median price.

    Medians are exact and found through value ranges, so no task holds all
    prices of a product; the priced lines are then joined to one median per
    product. A line repeated across files is reported once, with the smallest
    of its file ids.
    """
    clean = cleaning.drop_incomplete(load_current_ledger(spark, base_dir)).groupBy(*LEDGER_FIELDS).agg(F.min("file_id").alias("file_id"))
    priced = clean.select("id", "product", ledger_amount("sale_price").alias("price"), "file_id").where("price is not null")
    priced = stored(priced, "priced_lines")
    medians = stored(exact_medians(priced, "product", "price"), "median_prices")
    price, median = F.col("price"), F.col("median")
    return (
        priced.join(broadcast_if_small(medians), "product").where(F.abs(price - median) * 2 > median)
        .select("id", "product", price.try_cast("decimal(22,2)").alias("sale_price"), median.try_cast("decimal(23,3)").alias("median_price"), "file_id")
    )


def ledger_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw field over all landings: nulls, blanks, padding, non-ASCII, widths, distincts."""
    lines = read_table(spark, base_dir, "ledger_lines")
    pairs = ", ".join(f"'{c}', `{c}`" for c in LEDGER_FIELDS)
    long = lines.selectExpr(f"stack({len(LEDGER_FIELDS)}, {pairs}) AS (column_name, v)")
    v = F.col("v")
    blank = v.rlike(r"^\s*$")
    return (
        long.groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(v.isNull()).alias("nulls"),
            F.count_if(blank).alias("blank"),
            F.count_if(~blank & v.rlike(r"^\s|\s$")).alias("padded"),
            F.count_if(v.rlike(r"[^\x00-\x7F]")).alias("non_ascii"),
            F.max(F.char_length(v)).cast("int").alias("max_chars"),
            F.count_distinct(v).alias("distinct_values"),
        )
    )


def _landing_order(landed_files: DataFrame) -> DataFrame:
    w = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    return landed_files.withColumns({
        "replaces": F.lag("file_id").over(w),
        "replaced_by": F.lead("file_id").over(w),
    })


def _line_multiplicities(lines: DataFrame) -> DataFrame:
    """Each landing's distinct lines with how often each occurs."""
    return lines.groupBy("file_id", *LEDGER_FIELDS).agg(F.count(F.lit(1)).alias("n"))


def ingest_audit_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing: lines against reported, repeats, and the landing it replaces."""
    files = _landing_order(read_table(spark, base_dir, "landed_files"))
    counts = (
        _line_multiplicities(read_table(spark, base_dir, "ledger_lines"))
        .groupBy("file_id")
        .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    )
    joined = files.join(counts, "file_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    return joined.select(
        "file_id", "file_name", "landed_at", lines.alias("lines"),
        F.col("line_count").alias("reported"),
        F.greatest(F.col("line_count") - lines, F.lit(0)).cast("long").alias("missing_lines"),
        (lines - F.coalesce(F.col("distinct_lines"), F.lit(0))).cast("long").alias("repeated_lines"),
        "replaces", F.col("replaced_by").isNull().alias("is_current"),
    )


def file_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines added, removed and kept between consecutive landings of a file name.

    Each landing is the new side of at most one pair and the old side of at
    most one, so every line is tagged with its pair(s) by a broadcast join and
    the pair's lines are matched by a single grouping on (pair, line), which
    counts multiplicities map-side.
    """
    pairs = (
        _landing_order(read_table(spark, base_dir, "landed_files"))
        .where(F.col("replaces").isNotNull())
        .select("file_name", F.col("replaces").alias("old_file_id"),
                F.col("file_id").alias("new_file_id"))
    )
    roles = broadcast_if_small(
        pairs.select(F.col("new_file_id").alias("file_id"), F.col("new_file_id").alias("pair"),
                     F.lit(0).alias("is_old"))
        .unionByName(pairs.select(F.col("old_file_id").alias("file_id"),
                                  F.col("new_file_id").alias("pair"), F.lit(1).alias("is_old")))
    )
    tagged = read_table(spark, base_dir, "ledger_lines").join(roles, "file_id")
    per_line = tagged.groupBy("pair", *LEDGER_FIELDS).agg(
        F.sum("is_old").alias("o"),
        F.sum(1 - F.col("is_old")).alias("nn"),
    )
    per_pair = per_line.groupBy("pair").agg(
        F.sum(F.greatest(F.col("nn") - F.col("o"), F.lit(0))).alias("added_lines"),
        F.sum(F.greatest(F.col("o") - F.col("nn"), F.lit(0))).alias("removed_lines"),
        F.sum(F.least(F.col("o"), F.col("nn"))).alias("kept_lines"),
    )
    out = pairs.join(per_pair, pairs["new_file_id"] == per_pair["pair"], "left")
    return out.select(
        "file_name", "old_file_id", "new_file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["added_lines", "removed_lines", "kept_lines"]],
    )


def _header_key(c):
    return F.lower(F.regexp_replace(c, "_", " "))


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landings whose header differs from the expected ledger header."""
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADER])
    files = read_table(spark, base_dir, "landed_files").withColumn(
        "names", F.transform(F.split("header_line", ","), lambda x: F.trim(x))
    )
    names = F.col("names")
    missing = F.filter(expected, lambda e: ~F.exists(names, lambda n: _header_key(n) == _header_key(e)))
    extra = F.filter(names, lambda n: ~F.exists(expected, lambda e: _header_key(e) == _header_key(n)))
    respelled = F.exists(
        names, lambda n: F.exists(expected, lambda e: (_header_key(e) == _header_key(n)) & (e != n))
    )
    collision = F.exists(
        expected, lambda e: F.size(F.filter(names, lambda n: _header_key(n) == _header_key(e))) > 1
    )
    return (
        files.where(names != expected)
        .select("file_id", "file_name", missing.alias("missing_columns"),
                extra.alias("extra_columns"), respelled.alias("respelled"),
                collision.alias("collision"))
    )


def sales_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly change of sales per country and product, split into volume and price.

    The volume effect values the change in units at the previous year's price;
    the price effect is the rest, so both add up to the change. Years whose
    previous calendar year sold nothing are left out.
    """
    clean = _clean(spark, base_dir).select(
        "country", "product", F.year(parse_day_first_date("date")).alias("year"),
        parse_units("units_sold").alias("_units"), "sales",
    )
    yearly = clean.dropna(subset=["year", "_units"]).groupBy("country", "product", "year").agg(
        F.sum("_units").alias("units"), ledger_total("sales").alias("sales")
    )
    order = Window.partitionBy("country", "product").orderBy("year")
    before = {f"old_{c}": F.lag(c).over(order) for c in ("year", "units", "sales")}
    compared = yearly.withColumns(before).where((F.col("old_year") == F.col("year") - 1) & (F.col("old_units") > 0))
    cents = rounded_quotient((F.col("units") - F.col("old_units")) * F.col("old_sales") * 100, F.col("old_units"))
    volume = (cents.cast("decimal(22,0)") / 100).cast("decimal(22,2)")
    change = (F.col("sales") - F.col("old_sales")).cast("decimal(22,2)")
    return compared.select(
        "country", "product", "year", change.alias("sales_change"), volume.alias("volume_effect"),
        (change - volume).cast("decimal(22,2)").alias("price_effect"),
    )


def discount_band_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines whose discount band is not the one their discount rate belongs to.

    The rate is discounts over gross sales in whole percent. Lines without a
    rate or with a band outside ``DISCOUNT_BANDS`` are left out; a negative
    rate belongs to no band.
    """
    rate = rounded_quotient(ledger_amount("discounts") * 100, ledger_amount("gross_sales"))
    expected = F.lit(None).cast("string")
    for band, lowest in DISCOUNT_BANDS.items():
        expected = F.when(F.col("discount_rate") >= lowest, band).otherwise(expected)
    band = F.lower(F.trim("discount_band"))
    return (
        load_current_ledger(spark, base_dir)
        .where(band.isin([b.lower() for b in DISCOUNT_BANDS]))
        .withColumn("discount_rate", rate.cast("decimal(22,0)"))
        .withColumn("expected_band", expected)
        .where(F.col("discount_rate").isNotNull() & ~band.eqNullSafe(F.lower("expected_band")))
        .select("file_id", "id", "discount_band", "discount_rate", "expected_band")
    )


def amount_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current ledger with missing amounts filled from those they derive from.

    Amounts that can be read stay as they are, even where they contradict the
    others. ``repaired`` names the filled columns. The landed ledger is not
    changed; the result is a table of its own in the shared folder.
    """
    names = ["gross_sales", "sales", "cogs", "profit"]
    lines = load_current_ledger(spark, base_dir).select(
        "file_id", "id", "segment", "country", "product", parse_units("units_sold").alias("_units"),
        *[ledger_amount(c).cast("decimal(22,2)").alias(c) for c in ("sale_price", "manufacturing_price", "discounts")],
        *[ledger_amount(c).cast("decimal(22,2)").alias(f"_{c}") for c in names],
    )
    derived = {
        "gross_sales": F.col("_units") * F.col("sale_price"),
        "sales": F.col("gross_sales") - F.col("discounts"),
        "cogs": F.col("_units") * F.col("manufacturing_price"),
        "profit": F.col("sales") - F.col("cogs"),
    }
    for name, value in derived.items():
        lines = lines.withColumn(name, F.coalesce(f"_{name}", value.cast("decimal(22,2)")))
    filled = F.array_compact(F.array(*[F.when(F.col(f"_{n}").isNull() & F.col(n).isNotNull(), F.lit(n)) for n in names]))
    repaired = lines.select(
        "file_id", "id", "segment", "country", "product", "gross_sales", "discounts", "sales", "cogs", "profit",
        filled.alias("repaired"),
    )
    return stored(repaired, "repaired_ledger")
