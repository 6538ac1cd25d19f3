"""DuckDB SQL stating what the publishing jobs return."""

from __future__ import annotations

from ledgerworks.plans.ledger_reports_sql import CLEAN, CURRENT, FIELDS, amount
from ledgerworks.plans.staging_sql import CONVERSIONS, FAILED_COLUMNS, STAGING_DECLARATION

LEDGER_LINE_AUDIT_JOB_SQL = f"""WITH {CURRENT},
kinds AS (
  SELECT *, {amount('sales')} AS amount,
         CASE WHEN file_id NOT IN (SELECT file_id FROM current) THEN 'replaced'
              WHEN {amount('sales')} IS NULL OR country IS NULL OR segment IS NULL OR product IS NULL THEN 'incomplete'
              ELSE 'complete' END AS kind
  FROM ledger_lines),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY kind, {FIELDS} ORDER BY landed_at, file_id) AS copy FROM kinds)
SELECT file_id, source_file,
       CASE WHEN kind <> 'complete' THEN kind WHEN copy = 1 THEN 'counted' ELSE 'repeat' END AS outcome,
       count(*) AS lines, sum(amount) AS sales
FROM numbered GROUP BY ALL"""


def _standard(field: str) -> str:
    name = f"lower(trim(regexp_replace(nfc_normalize({field}), '[\\s\\p{{Z}}]+', ' ', 'g')))"
    return f"""{field}_forms AS (
  SELECT {field} AS written, first_value({field}) OVER (PARTITION BY {name} ORDER BY count(*) DESC, {field}) AS standard
  FROM current WHERE {field} IS NOT NULL GROUP BY {field})"""


STANDARD_NAMES_JOB_SQL = f"""WITH {CURRENT}, {_standard('country')}, {_standard('segment')}, {_standard('product')}
SELECT current.* EXCLUDE (source_file, landed_at)
       REPLACE (c.standard AS country, s.standard AS segment, p.standard AS product)
FROM current LEFT JOIN country_forms c ON country = c.written
     LEFT JOIN segment_forms s ON segment = s.written LEFT JOIN product_forms p ON product = p.written"""

_TEXTS = ", ".join(
    f"strftime(s_{name}, '%d-%m-%Y') AS {name}" if kind == "date" else f"CAST(s_{name} AS VARCHAR) AS {name}"
    for name, kind, _ in STAGING_DECLARATION
)
WAREHOUSE_EXPORT_JOB_SQL = f"""WITH {CLEAN}, conv AS (SELECT *, {CONVERSIONS} FROM clean)
SELECT {_TEXTS} FROM conv WHERE len(list_filter([{FAILED_COLUMNS}], lambda x: x IS NOT NULL)) = 0"""
