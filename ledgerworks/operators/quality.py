"""Data-quality rules and observations of a job's result.

Rules are Python values, not parsed text: a metric, a comparison and a
threshold. All rule metrics of a frame are computed in one aggregate.
Observations (row count, per-column null count, minimum and maximum) are
gathered with ``DataFrame.observe`` while the result is being written, so
checking costs no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.parse import is_amount
from ledgerworks.session import broadcast_if_small

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """``metric comparison threshold``, optionally about one column."""

    text: str
    metric: str
    comparison: str
    threshold: float
    column: str | None = None

    def metric_expr(self, df: DataFrame) -> Column:
        if self.metric == "ColumnCount":
            return F.lit(float(len(df.columns)))
        if self.metric == "RowCount":
            return F.count(F.lit(1)).cast("double")
        if self.metric == "Completeness":
            return (F.count(F.col(self.column)) / F.count(F.lit(1))).cast("double")
        raise ValueError(f"unknown quality metric {self.metric!r}")


# The product job's ruleset: the result must have at least one column.
PRODUCT_RULESET = [Rule("ColumnCount > 0", "ColumnCount", ">", 0.0)]


def evaluate_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: its text, the observed metric and whether it passed.

    The data is read only when a rule needs more than the columns' names.
    """
    source = df if any(r.metric != "ColumnCount" for r in rules) else df.sparkSession.range(1)
    observed = source.agg(*[r.metric_expr(df).alias(f"m{i}") for i, r in enumerate(rules)])
    rows = []
    for i, r in enumerate(rules):
        value = F.col(f"m{i}")
        passed = {
            ">": value > r.threshold, ">=": value >= r.threshold, "<": value < r.threshold,
            "<=": value <= r.threshold, "=": value == r.threshold, "==": value == r.threshold,
        }[r.comparison]
        rows.append(F.struct(F.lit(r.text).alias("rule"), value.alias("observed"),
                             passed.alias("passed")))
    return observed.select(F.inline(F.array(*rows)))


def observation_for(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach row count and per-column nulls, minimum and maximum to ``df``."""
    obs = Observation(name)
    exprs = [F.count(F.lit(1)).alias("rows")]
    for c in df.columns:
        col = F.col(f"`{c}`")
        exprs += [F.count_if(col.isNull()).alias(f"{c}\u0000nulls"),
                  F.min(col).cast("string").alias(f"{c}\u0000min"),
                  F.max(col).cast("string").alias(f"{c}\u0000max")]
    return df.observe(obs, *exprs), obs


def observation_rows(columns: list[str], metrics: dict) -> list[tuple]:
    """Observed metrics as ``(column_name, rows, nulls, min_value, max_value)`` rows."""
    return [
        (c, metrics["rows"], metrics[f"{c}\u0000nulls"], metrics[f"{c}\u0000min"],
         metrics[f"{c}\u0000max"])
        for c in columns
    ]


def results_by_month(lines: DataFrame, in_force: DataFrame, months: DataFrame) -> DataFrame:
    """Row count and nulls per column of the product result, as each month left the ledger.

    ``run_month, name, value``. The lines are read once: groups are found per
    landing, landings in force over the same months are merged, and only these
    merged groups are spread over the months.
    """
    groups = lines.groupBy("file_id", "country", "product").agg(
        F.bool_or(is_amount("sales")).alias("sales"), F.bool_or(is_amount("profit")).alias("profit")
    )
    flags = [F.bool_or(c).alias(c) for c in ("sales", "profit")]
    merged = groups.join(broadcast_if_small(in_force), "file_id").groupBy("country", "product", "from_month", "before_month").agg(*flags)
    run_months = F.filter("months", lambda m: (m >= F.col("from_month")) & F.coalesce(m < F.col("before_month"), F.lit(True)))
    listed = F.broadcast(months.agg(F.sort_array(F.collect_set("run_month")).alias("months")))  # one row
    results = merged.join(listed).select("country", "product", "sales", "profit", F.explode(run_months).alias("run_month"))
    per_month = results.groupBy("run_month", "country", "product").agg(*flags).groupBy("run_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("country").isNull()).alias("country"),
        F.count_if(F.col("product").isNull()).alias("product"), F.count_if(~F.col("sales")).alias("total_sales"),
        F.count_if(~F.col("profit")).alias("sum_profit"), F.count_if(~F.col("profit")).alias("avg_profit"),
    )
    return per_month.unpivot("run_month", None, "name", "value")


# A row holds either one column's observations, numbered in column order, or one rule's outcome.
RESULTS_SCHEMA = ("context string, published_at timestamp, position int, column_name string, rows bigint, "
                  "nulls bigint, min_value string, max_value string, rule string, observed double, passed boolean")


def publish_rows(rows: DataFrame, table: str, path: str) -> bool:
    """Append ``rows`` to a results table; a failure is logged and reported as False, never raised."""
    try:
        rows.write.mode("append").option("path", path).saveAsTable(table)
        return True
    except Exception as exc:  # publishing is best effort by design
        log.warning("publishing to %s failed: %s", table, exc)
        return False


def publish_results(spark: SparkSession, context: str, columns: list[str], obs: Observation,
                    rule_results: DataFrame, results_table: str, results_path: str) -> bool:
    """Append observations and rule outcomes to the results table under ``context``; best effort.

    A failed publish is logged and reported as False; it never fails the job.
    """
    try:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(context, now, i, *r, None, None, None)
                for i, r in enumerate(observation_rows(columns, obs.get), start=1)]
        rows += [(context, now, None, None, None, None, None, None, r["rule"], r["observed"], r["passed"])
                 for r in rule_results.collect()]
        (spark.createDataFrame(rows, RESULTS_SCHEMA).write.mode("append")
         .option("path", results_path).saveAsTable(results_table))
        return True
    except Exception as exc:  # publishing is best effort by design
        log.warning("publishing quality results for %s failed: %s", context, exc)
        return False
