"""DuckDB SQL stating what the staging load and its summaries return.

The declared staging columns are spelled out here as the staging_columns
table declares them: text widths, integer, decimal precisions and the date.
"""

from __future__ import annotations

from ledgerworks.plans.ledger_reports_sql import CURRENT, amount, day_first_date, integer

# (column, type, width or precision) as declared for the staging table.
STAGING_DECLARATION = [
    ("id", "varchar", 20), ("segment", "varchar", 50), ("country", "varchar", 50),
    ("product", "varchar", 100), ("units_sold", "integer", None),
    ("manufacturing_price", "decimal", 10), ("sale_price", "decimal", 10),
    ("gross_sales", "decimal", 12), ("discounts", "decimal", 12), ("sales", "decimal", 12),
    ("cogs", "decimal", 12), ("profit", "decimal", 12), ("date", "date", None),
    ("year", "integer", None),
]


def _convert(name: str, kind: str, size: int | None) -> str:
    if kind == "varchar":
        return f"(CASE WHEN length({name}) <= {size} THEN {name} END)"
    if kind == "integer":
        return integer(name)
    if kind == "decimal":
        return amount(name, size)
    return day_first_date(name)


CONVERSIONS = ",\n         ".join(
    f"{_convert(n, k, s)} AS s_{n}" for n, k, s in STAGING_DECLARATION
)
FAILED_COLUMNS = ",\n    ".join(
    f"CASE WHEN {n} IS NOT NULL AND s_{n} IS NULL THEN '{n}' END" for n, _, _ in STAGING_DECLARATION
)

CONVERTED = f"""{CURRENT},
conv AS (
  SELECT *, {CONVERSIONS}
  FROM current),
checked AS (
  SELECT *, list_filter([
    {FAILED_COLUMNS}], lambda x: x IS NOT NULL) AS failed_columns
  FROM conv),
staged AS (
  SELECT {', '.join(f's_{n} AS {n}' for n, _, _ in STAGING_DECLARATION)}
  FROM checked WHERE len(failed_columns) = 0)"""

STAGING_DAILY_SUMMARY_SQL = f"""WITH {CONVERTED}
SELECT date AS transaction_date, product AS category, count(*) AS transaction_count,
       sum(sales) AS total_amount
FROM staged GROUP BY ALL"""

DAILY_SUMMARY_BY_CATEGORY_SQL = f"""WITH {CONVERTED}
SELECT date AS transaction_date, country AS category, count(*) AS transaction_count,
       sum(profit) AS total_amount
FROM staged GROUP BY ALL"""

STAGING_LOAD_QUARANTINE_SQL = f"""WITH {CONVERTED}
SELECT file_id, id, failed_columns FROM checked WHERE len(failed_columns) > 0"""

QUARANTINE_REASON_SUMMARY_SQL = f"""WITH {CONVERTED},
r AS (SELECT file_id, failed_columns FROM checked WHERE len(failed_columns) > 0),
f AS (SELECT file_id, count(*) AS rejected_lines FROM r GROUP BY file_id)
SELECT file_id, column_name, count(*) AS failed_lines, any_value(rejected_lines) AS rejected_lines
FROM (SELECT file_id, unnest(failed_columns) AS column_name FROM r) JOIN f USING (file_id)
GROUP BY file_id, column_name"""

STAGED_ROWS_SQL = f"WITH {CONVERTED} SELECT * FROM staged"

DAILY_SUMMARY_CHANGE_FEED_SQL = f"""WITH conv AS (SELECT *, {CONVERSIONS} FROM ledger_lines),
loaded AS (
  SELECT file_id, s_date AS transaction_date, product AS category, coalesce(s_sales, 0) AS amount FROM conv
  WHERE len(list_filter([{FAILED_COLUMNS}], lambda x: x IS NOT NULL)) = 0),
landings AS (
  SELECT file_id, landed_at, lag(file_id) OVER (PARTITION BY source_file ORDER BY landed_at, file_id) AS replaces
  FROM (SELECT DISTINCT source_file, landed_at, file_id FROM ledger_lines)),
signed AS (
  SELECT a.file_id, landed_at, transaction_date, category, 1 AS n, amount FROM landings a JOIN loaded USING (file_id)
  UNION ALL SELECT a.file_id, landed_at, transaction_date, category, -1, -amount FROM landings a JOIN loaded b ON b.file_id = a.replaces)
SELECT file_id, landed_at, transaction_date, category, sum(n) AS count_change, sum(amount) AS amount_change
FROM signed GROUP BY ALL HAVING sum(n) <> 0 OR sum(amount) <> 0"""
