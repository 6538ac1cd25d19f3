"""DuckDB SQL stating what each ledger report returns.

Each constant states, over the tables ``ledger_lines`` and ``landed_files``,
what the Spark report of the same name returns; the tests run both and
compare the rows. Margins use integer arithmetic so that rounding ties are
decided exactly, as Spark's decimal division does.
"""

from __future__ import annotations


def amount(col: str, precision: int = 28) -> str:
    """Decimal reading of a text amount, null when it does not have the form."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL({precision},2)) END)")


def day_first_date(col: str) -> str:
    """Date reading of ``dd-MM-yyyy`` or ``dd/MM/yyyy`` text."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime(trim({col}), '%d-%m-%Y') AS DATE) "
            f"WHEN regexp_full_match(trim({col}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime(trim({col}), '%d/%m/%Y') AS DATE) END)")


def integer(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+') THEN TRY_CAST(trim({col}) AS INTEGER) END)"


def margin(profit: str, sales: str) -> str:
    """Profit over sales rounded half away from zero to 4 places, exactly."""
    p, s = f"CAST(abs({profit}) * 100 AS HUGEINT)", f"CAST(abs({sales}) * 100 AS HUGEINT)"
    return (f"(sign({profit}) * sign({sales}) * "
            f"(({p} * 20000 + {s}) // nullif({s} * 2, 0)) / 10000.0)")


FIELDS = ("id, segment, country, product, discount_band, units_sold, manufacturing_price, "
          "sale_price, gross_sales, discounts, sales, cogs, profit, date, month_number, "
          "month_name, year")

CURRENT = """current AS (
  SELECT * FROM ledger_lines WHERE file_id IN (
    SELECT file_id FROM (
      SELECT file_id, row_number() OVER (PARTITION BY source_file
                                         ORDER BY landed_at DESC, file_id DESC) AS rn
      FROM (SELECT DISTINCT source_file, landed_at, file_id FROM ledger_lines)
    ) WHERE rn = 1))"""

CLEAN = f"""{CURRENT},
clean AS (
  SELECT DISTINCT {FIELDS} FROM current
  WHERE segment IS NOT NULL AND country IS NOT NULL AND product IS NOT NULL
    AND {amount('sales')} IS NOT NULL)"""

DATED_CLEAN = f"""{CLEAN},
dated AS (
  SELECT *, {day_first_date('date')} AS d FROM clean),
monthly AS (
  SELECT country, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         count(*) AS lines, sum({amount('sales')}) AS month_sales,
         sum({amount('profit')}) AS month_profit
  FROM dated WHERE d IS NOT NULL GROUP BY ALL)"""

CURRENT_LEDGER_BY_FILE_SQL = f"WITH {CURRENT} SELECT * FROM current"

TYPED_LEDGER_SQL = f"""WITH {CURRENT}
SELECT id, segment, country, product, discount_band, {integer('units_sold')} AS units_sold,
       {amount('manufacturing_price', 10)} AS manufacturing_price,
       {amount('sale_price', 10)} AS sale_price, {amount('gross_sales', 12)} AS gross_sales,
       {amount('discounts', 12)} AS discounts, {amount('sales', 12)} AS sales, {amount('cogs', 12)} AS cogs,
       {amount('profit', 12)} AS profit, {day_first_date('date')} AS date,
       {integer('month_number')} AS month_number, month_name, {integer('year')} AS year, file_id
FROM current"""

PARSE_LEDGER_DATES_SQL = f"""WITH {CURRENT}
SELECT file_id, id, date AS date_text, {day_first_date('date')} AS date FROM current"""

INCOMPLETE_LEDGER_ROWS_SQL = f"""WITH {CURRENT}, m AS (
  SELECT file_id, id, list_filter([
    CASE WHEN segment IS NULL THEN 'segment' END,
    CASE WHEN country IS NULL THEN 'country' END,
    CASE WHEN product IS NULL THEN 'product' END,
    CASE WHEN {amount('sales')} IS NULL THEN 'sales' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM current)
SELECT * FROM m WHERE len(missing_columns) > 0"""

DUPLICATE_ROW_GROUPS_SQL = f"""WITH {CURRENT}
SELECT {FIELDS}, count(*) AS copies FROM current GROUP BY ALL HAVING count(*) >= 2"""

DISTINCT_LEDGER_ROWS_SQL = f"WITH {CURRENT} SELECT DISTINCT {FIELDS} FROM current"

CONFLICTING_LEDGER_IDS_SQL = f"""WITH {CURRENT}
SELECT id, count(DISTINCT ({FIELDS})) AS variants, count(*) AS lines,
       count(DISTINCT file_id) AS files
FROM current GROUP BY id HAVING count(DISTINCT ({FIELDS})) >= 2"""

LOSS_MAKING_ROWS_SQL = f"""WITH {CLEAN}
SELECT id, country, segment, product, {amount('sales', 12)} AS sales, {amount('profit', 12)} AS profit,
       CASE WHEN {amount('profit')} IS NULL THEN 'missing'
            WHEN {amount('profit')} = 0 THEN 'zero' ELSE 'negative' END AS reason
FROM clean WHERE coalesce({amount('profit')} <= 0, true)"""

PROFIT_MARGIN_ROWS_SQL = f"""WITH {CURRENT}, a AS (
  SELECT file_id, id, {amount('sales')} AS sales, {amount('profit')} AS profit FROM current)
SELECT file_id, id, TRY_CAST(sales AS DECIMAL(12,2)) AS sales, TRY_CAST(profit AS DECIMAL(12,2)) AS profit,
       {margin('profit', 'sales')} AS margin FROM a"""

AMOUNT_IDENTITY_VIOLATIONS_SQL = f"""WITH {CURRENT}, a AS (
  SELECT file_id, id,
         CASE WHEN regexp_full_match(trim(units_sold), '[0-9]+')
              THEN TRY_CAST(trim(units_sold) AS DECIMAL(20,0)) END AS u,
         {amount('sale_price', 20)} AS sp, {amount('manufacturing_price', 20)} AS mp,
         {amount('gross_sales', 20)} AS g, {amount('discounts', 20)} AS di,
         {amount('sales', 20)} AS s, {amount('cogs', 20)} AS c, {amount('profit', 20)} AS p
  FROM current), f AS (
  SELECT file_id, id, list_filter([
    CASE WHEN g <> u * sp THEN 'gross_sales' END,
    CASE WHEN s <> g - di THEN 'sales' END,
    CASE WHEN c <> u * mp THEN 'cogs' END,
    CASE WHEN p <> s - c THEN 'profit' END], lambda x: x IS NOT NULL) AS failed
  FROM a)
SELECT * FROM f WHERE len(failed) > 0"""

MONTH_FIELD_MISMATCHES_SQL = f"""WITH {CURRENT}, a AS (
  SELECT file_id, id, {day_first_date('date')} AS d, {integer('month_number')} AS mn,
         month_name, {integer('year')} AS y FROM current), f AS (
  SELECT file_id, id, d AS date, list_filter([
    CASE WHEN coalesce(mn <> month(d), true) THEN 'month_number' END,
    CASE WHEN coalesce(month_name <> monthname(d), true) THEN 'month_name' END,
    CASE WHEN coalesce(y <> year(d), true) THEN 'year' END], lambda x: x IS NOT NULL) AS mismatched
  FROM a WHERE d IS NOT NULL)
SELECT * FROM f WHERE len(mismatched) > 0"""

SEGMENT_TOTALS_SQL = f"""WITH {CLEAN}
SELECT country AS Country, segment AS Segment, product AS Product,
       sum({amount('sales')}) AS TotalSales, sum({amount('profit')}) AS TotalProfit
FROM clean GROUP BY ALL"""

SEGMENT_TOTALS_BY_LANDING_MONTH_SQL = f"""WITH {CURRENT},
firsts AS (
  SELECT {FIELDS}, min(landed_at) AS first_landed_at FROM current
  WHERE segment IS NOT NULL AND country IS NOT NULL AND product IS NOT NULL
    AND {amount('sales')} IS NOT NULL
  GROUP BY ALL),
monthly AS (
  SELECT CAST(date_trunc('month', timezone('UTC', first_landed_at)) AS DATE) AS landing_month,
         country AS Country, segment AS Segment, product AS Product,
         sum({amount('sales')}) AS MonthSales, sum({amount('profit')}) AS MonthProfit
  FROM firsts GROUP BY ALL)
SELECT *,
       sum(MonthSales) OVER w AS TotalSales, sum(MonthProfit) OVER w AS TotalProfit
FROM monthly
WINDOW w AS (PARTITION BY Country, Segment, Product ORDER BY landing_month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

EXPECTED_MONTH_SALES_SQL = f"""WITH {CURRENT},
firsts AS (
  SELECT {FIELDS}, date_trunc('month', timezone('UTC', min(landed_at)))::DATE AS landed FROM current
  WHERE segment IS NOT NULL AND country IS NOT NULL AND product IS NOT NULL AND {amount('sales')} IS NOT NULL
  GROUP BY {FIELDS}),
dated AS (SELECT date_trunc('month', {day_first_date('date')})::DATE AS m, landed, {amount('sales')} AS s FROM firsts),
ends AS (SELECT min(landed) AS f, max(landed) AS l FROM firsts),
months AS (SELECT unnest(generate_series(f, l, INTERVAL 1 MONTH))::DATE AS m, f, l FROM ends),
ages AS (SELECT m, f, l, unnest(generate_series(0, datediff('month', m, l))) AS d FROM months),
received AS (
  SELECT a.m, a.f, a.l, a.d, coalesce(sum(s), 0) AS s FROM ages a
  LEFT JOIN dated b ON a.m = b.m AND datediff('month', a.m, b.landed) <= a.d GROUP BY ALL),
growth AS (
  SELECT a.d, CASE WHEN sum(a.s) = 0 THEN 1 ELSE sum(b.s)::DOUBLE / sum(a.s)::DOUBLE END AS g
  FROM received a JOIN received b ON a.m = b.m AND b.d = a.d + 1 GROUP BY a.d)
SELECT m AS month, s AS received_sales,
       s::DOUBLE * coalesce((SELECT product(g) FROM growth WHERE growth.d >= received.d), 1) AS expected_sales
FROM received WHERE d = datediff('month', m, l)"""

PROFITABLE_SEGMENT_TOTALS_SQL = f"""WITH {CLEAN}, p AS (
  SELECT *, {amount('sales')} AS s, {amount('profit')} AS pr FROM clean
  WHERE {amount('profit')} > 0)
SELECT country AS Country, segment AS Segment, product AS Product,
       sum(s) AS TotalSales, sum(pr) AS TotalProfit,
       CAST(sum({margin('pr', 's')}) AS DOUBLE) / count({margin('pr', 's')}) AS AvgProfitMargin
FROM p GROUP BY ALL"""

PRODUCT_PROFIT_SUMMARY_SQL = f"""WITH {CURRENT}
SELECT country, product, sum({amount('sales')}) AS total_sales,
       sum({amount('profit')}) AS sum_profit,
       CAST(sum({amount('profit')}) AS DOUBLE) / nullif(count({amount('profit')}), 0) AS avg_profit
FROM current GROUP BY ALL"""

CLEAN_PRODUCT_PROFIT_SQL = f"""WITH {CLEAN}
SELECT country, product, sum({amount('sales')}) AS total_sales,
       sum({amount('profit')}) AS sum_profit,
       CAST(sum({amount('profit')}) AS DOUBLE) / nullif(count({amount('profit')}), 0) AS avg_profit
FROM clean GROUP BY ALL"""

LEDGER_GRAND_TOTALS_SQL = f"""WITH {CURRENT}
SELECT sum({amount('sales')}) AS total_sales, sum({amount('profit')}) AS sum_profit,
       CAST(sum({amount('profit')}) AS DOUBLE) / nullif(count({amount('profit')}), 0) AS avg_profit,
       count(*) AS lines
FROM current"""

AVG_PROFIT_MARGIN_BY_SEGMENT_SQL = f"""WITH {CLEAN}, m AS (
  SELECT country, segment, product,
         {margin(amount('profit'), amount('sales'))} AS mg FROM clean)
SELECT country AS Country, segment AS Segment, product AS Product,
       CAST(sum(mg) AS DOUBLE) / nullif(count(mg), 0) AS AvgProfitMargin, count(*) AS rows
FROM m GROUP BY ALL"""

MONTHLY_SALES_BY_COUNTRY_SQL = f"""WITH {DATED_CLEAN}
SELECT country, year, month, lines, month_sales AS total_sales, month_profit AS total_profit
FROM monthly"""

COUNTRY_RUNNING_SALES_SQL = f"""WITH {DATED_CLEAN}
SELECT country, year, month, month_sales,
       sum(month_sales) OVER (PARTITION BY country ORDER BY year, month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sales
FROM monthly"""

SALES_GROWTH_BY_MONTH_SQL = f"""WITH {DATED_CLEAN}, m AS (
  SELECT *, year * 12 + month - 1 AS idx FROM monthly)
SELECT a.country, a.year, a.month, a.month_sales, b.month_sales AS previous_sales,
       CAST(round((a.month_sales - b.month_sales) / nullif(b.month_sales, 0), 4) AS DOUBLE) AS growth
FROM m a LEFT JOIN m b ON a.country = b.country AND a.idx = b.idx + 1"""

AGGREGATE_BY_SPEC_SQL = f"""WITH {CURRENT}, t AS (
  SELECT segment, {integer('units_sold')} AS units_sold, {amount('sale_price', 10)} AS sale_price,
         {amount('profit', 12)} AS profit, id FROM current)
SELECT segment, sum(units_sold) AS sum_units_sold, min(sale_price) AS min_sale_price,
       max(sale_price) AS max_sale_price,
       CAST(sum(profit) AS DOUBLE) / nullif(count(profit), 0) AS avg_profit,
       sum(profit) AS sum_profit, count(id) AS count_id
FROM t GROUP BY segment"""

PRODUCT_TOTALS_RECONCILIATION_SQL = f"""WITH {CLEAN},
raw AS (SELECT country, product, sum({amount('sales')}) AS raw_sales FROM current GROUP BY ALL),
cl AS (SELECT country, product, sum({amount('sales')}) AS clean_sales FROM clean GROUP BY ALL)
SELECT coalesce(raw.country, cl.country) AS country, coalesce(raw.product, cl.product) AS product,
       raw_sales, clean_sales, coalesce(raw_sales, 0) - coalesce(clean_sales, 0) AS difference
FROM raw FULL JOIN cl ON raw.country IS NOT DISTINCT FROM cl.country
                     AND raw.product IS NOT DISTINCT FROM cl.product"""

SEGMENT_ROLLUP_TOTALS_SQL = f"""WITH {CLEAN}
SELECT CAST(3 - bit_count(grouping(country, segment, product)) AS INTEGER) AS level,
       country, segment, product, count(*) AS lines,
       sum({amount('sales')}) AS total_sales, sum({amount('profit')}) AS total_profit
FROM clean GROUP BY ROLLUP (country, segment, product)"""

TOP_PRODUCTS_BY_COUNTRY_SQL = f"""WITH {CLEAN}, t AS (
  SELECT country, product, sum({amount('profit')}) AS total_profit FROM clean GROUP BY ALL
  HAVING sum({amount('profit')}) IS NOT NULL), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY total_profit DESC) AS INTEGER) AS rank
  FROM t)
SELECT * FROM r WHERE rank <= 3"""

DISCOUNT_BAND_SUMMARY_SQL = f"""WITH {CLEAN}, b AS (
  SELECT discount_band, count(*) AS lines, sum({amount('gross_sales')}) AS gross_sales,
         sum({amount('discounts')}) AS discounts FROM clean GROUP BY ALL)
SELECT *, CAST(round(discounts / nullif(gross_sales, 0), 4) AS DOUBLE) AS discount_rate FROM b"""

SEGMENT_SHARE_OF_COUNTRY_SQL = f"""WITH {CLEAN}, s AS (
  SELECT country, segment, sum({amount('sales')}) AS segment_sales FROM clean GROUP BY ALL),
c AS (SELECT *, sum(segment_sales) OVER (PARTITION BY country) AS country_sales FROM s)
SELECT *, CAST(round(segment_sales / nullif(country_sales, 0), 4) AS DOUBLE) AS share FROM c"""

SEGMENT_SALES_PIVOT_SQL = f"""WITH {CLEAN}, a AS (SELECT *, {amount('sales')} AS s FROM clean)
SELECT country,
       sum(s) FILTER (WHERE segment = 'Consumer') AS consumer,
       sum(s) FILTER (WHERE segment = 'Corporate') AS corporate,
       sum(s) FILTER (WHERE segment = 'Home Office') AS home_office,
       sum(s) FILTER (WHERE segment = 'Small Business') AS small_business,
       sum(s) FILTER (WHERE segment = 'Government') AS government,
       sum(s) FILTER (WHERE segment NOT IN ('Consumer', 'Corporate', 'Home Office',
                                            'Small Business', 'Government')) AS other_sales,
       sum(s) AS total_sales
FROM a GROUP BY country"""

LATE_LEDGER_LINES_SQL = f"""WITH {CURRENT}, a AS (
  SELECT id, source_file, file_id, {day_first_date('date')} AS date, landed_at FROM current)
SELECT *, CAST(CAST(timezone('UTC', landed_at) AS DATE) - date AS INTEGER) AS days_late FROM a
WHERE CAST(timezone('UTC', landed_at) AS DATE) - date > 90"""

LATEST_LINE_PER_ID_SQL = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_id DESC,
    id, segment NULLS FIRST, country NULLS FIRST, product NULLS FIRST,
    discount_band NULLS FIRST, units_sold NULLS FIRST, manufacturing_price NULLS FIRST,
    sale_price NULLS FIRST, gross_sales NULLS FIRST, discounts NULLS FIRST, sales NULLS FIRST,
    cogs NULLS FIRST, profit NULLS FIRST, date NULLS FIRST, month_number NULLS FIRST,
    month_name NULLS FIRST, year NULLS FIRST) AS rn,
    count(DISTINCT file_id) OVER (PARTITION BY id) AS versions
  FROM ledger_lines)
SELECT {FIELDS}, file_id, versions FROM r WHERE rn = 1"""

CROSS_FILE_DUPLICATE_LINES_SQL = f"""WITH {CURRENT}
SELECT id, count(DISTINCT source_file) AS files, count(*) AS occurrences,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM current GROUP BY {FIELDS} HAVING count(DISTINCT source_file) >= 2"""

_FIELD_VALUES = "\n  UNION ALL ".join(
    f"SELECT '{f}' AS column_name, {f} AS v FROM ledger_lines" for f in FIELDS.split(", ")
)

LEDGER_COLUMN_PROFILE_SQL = f"""WITH u AS (
  {_FIELD_VALUES})
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(v, '\\s*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(v, '\\s*')
                        AND regexp_matches(v, '^\\s|\\s$')) AS padded,
       count(*) FILTER (WHERE regexp_matches(v, '[^\\x00-\\x7F]')) AS non_ascii,
       CAST(max(length(v)) AS INTEGER) AS max_chars, count(DISTINCT v) AS distinct_values
FROM u GROUP BY column_name"""

INGEST_AUDIT_BY_FILE_SQL = f"""WITH m AS (
  SELECT file_id, {FIELDS}, count(*) AS n FROM ledger_lines GROUP BY ALL),
c AS (SELECT file_id, sum(n) AS lines, count(*) AS dl FROM m GROUP BY file_id),
o AS (SELECT *, lag(file_id) OVER w AS replaces, lead(file_id) OVER w AS nxt
      FROM landed_files WINDOW w AS (PARTITION BY file_name ORDER BY landed_at, file_id))
SELECT o.file_id, file_name, landed_at, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       line_count AS reported, greatest(line_count - coalesce(lines, 0), 0) AS missing_lines,
       CAST(coalesce(lines, 0) - coalesce(dl, 0) AS BIGINT) AS repeated_lines,
       replaces, nxt IS NULL AS is_current
FROM o LEFT JOIN c USING (file_id)"""

FILE_VERSION_CHANGES_SQL = f"""WITH o AS (
  SELECT file_name, lag(file_id) OVER (PARTITION BY file_name ORDER BY landed_at, file_id) AS old_file_id,
         file_id AS new_file_id FROM landed_files),
p AS (SELECT * FROM o WHERE old_file_id IS NOT NULL),
m AS (SELECT file_id, {FIELDS}, count(*) AS n FROM ledger_lines GROUP BY ALL),
x AS (
  SELECT p.new_file_id AS pair, {', '.join('m.' + f for f in FIELDS.split(', '))},
         sum(CASE WHEN m.file_id = p.old_file_id THEN n ELSE 0 END) AS o,
         sum(CASE WHEN m.file_id = p.new_file_id THEN n ELSE 0 END) AS nn
  FROM p JOIN m ON m.file_id IN (p.old_file_id, p.new_file_id) GROUP BY ALL),
s AS (SELECT pair, sum(greatest(nn - o, 0)) AS a, sum(greatest(o - nn, 0)) AS r,
             sum(least(o, nn)) AS k FROM x GROUP BY pair)
SELECT file_name, old_file_id, new_file_id, CAST(coalesce(a, 0) AS BIGINT) AS added_lines,
       CAST(coalesce(r, 0) AS BIGINT) AS removed_lines, CAST(coalesce(k, 0) AS BIGINT) AS kept_lines
FROM p LEFT JOIN s ON s.pair = p.new_file_id"""

LANDED_RAW_LEDGER_SQL = f"WITH {CURRENT} SELECT {FIELDS}, source_file FROM current"

QUALITY_RULE_RESULTS_SQL = "SELECT 'ColumnCount > 0' AS rule, 5.0 AS observed, true AS passed"


def units(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]+') THEN TRY_CAST(trim({col}) AS BIGINT) END)"


def quotient(num: str, den: str) -> str:
    """Whole-number quotient of two whole numbers, ties away from zero."""
    return f"(sign({num}) * sign({den}) * ((abs({num}) * 2 + abs({den})) // nullif(abs({den}) * 2, 0)))"


SALES_CHANGE_DRIVERS_SQL = f"""WITH {CLEAN},
lines AS (
  SELECT country, product, CAST(year({day_first_date('date')}) AS INTEGER) AS y,
         {units('units_sold')} AS u, {amount('sales', 28)} AS s FROM clean),
yearly AS (
  SELECT country, product, y, sum(u) AS u, CAST(sum(s) * 100 AS HUGEINT) AS s
  FROM lines WHERE y IS NOT NULL AND u IS NOT NULL GROUP BY ALL),
effects AS (
  SELECT a.country, a.product, a.y, a.s - b.s AS change, {quotient('((a.u - b.u) * b.s)', 'b.u')} AS volume
  FROM yearly a JOIN yearly b ON a.country = b.country AND a.product = b.product AND a.y = b.y + 1
  WHERE b.u > 0)
SELECT country, product, y AS year, change / 100 AS sales_change, volume / 100 AS volume_effect,
       (change - volume) / 100 AS price_effect
FROM effects"""

DISCOUNT_BAND_CONSISTENCY_SQL = f"""WITH {CURRENT},
cents AS (
  SELECT file_id, id, discount_band, lower(trim(discount_band)) AS band,
         CAST({amount('discounts', 28)} * 100 AS HUGEINT) * 100 AS d,
         CAST({amount('gross_sales', 28)} * 100 AS HUGEINT) AS g FROM current),
rated AS (SELECT *, {quotient('d', 'g')} AS rate FROM cents),
expected AS (
  SELECT *, CASE WHEN rate >= 20 THEN 'High' WHEN rate >= 10 THEN 'Medium'
                 WHEN rate >= 1 THEN 'Low' WHEN rate >= 0 THEN 'None' END AS expected_band FROM rated)
SELECT file_id, id, discount_band, rate AS discount_rate, expected_band FROM expected
WHERE band IN ('none', 'low', 'medium', 'high') AND rate IS NOT NULL
  AND band IS DISTINCT FROM lower(expected_band)"""

AMOUNT_REPAIR_JOB_SQL = f"""WITH {CURRENT},
a AS (
  SELECT file_id, id, segment, country, product, {units('units_sold')} AS u,
         {amount('sale_price', 18)} AS sp, {amount('manufacturing_price', 18)} AS mp,
         {amount('gross_sales', 22)} AS g0, {amount('discounts', 22)} AS d, {amount('sales', 22)} AS s0,
         {amount('cogs', 22)} AS c0, {amount('profit', 22)} AS p0 FROM current),
b AS (SELECT *, coalesce(g0, CAST(u * sp AS DECIMAL(22,2))) AS g, coalesce(c0, CAST(u * mp AS DECIMAL(22,2))) AS c FROM a),
e AS (SELECT *, coalesce(s0, g - d) AS s FROM b),
f AS (SELECT *, coalesce(p0, s - c) AS p FROM e)
SELECT file_id, id, segment, country, product, g AS gross_sales, d AS discounts, s AS sales, c AS cogs, p AS profit,
       list_filter([CASE WHEN g0 IS NULL AND g IS NOT NULL THEN 'gross_sales' END,
                    CASE WHEN s0 IS NULL AND s IS NOT NULL THEN 'sales' END,
                    CASE WHEN c0 IS NULL AND c IS NOT NULL THEN 'cogs' END,
                    CASE WHEN p0 IS NULL AND p IS NOT NULL THEN 'profit' END], lambda x: x IS NOT NULL) AS repaired
FROM f"""

_REST = FIELDS.removeprefix("id, ")
_ORDER = ", ".join(f"{f} NULLS FIRST" for f in _REST.split(", "))

LEDGER_VERSION_HISTORY_SQL = f"""WITH upserts AS (
  SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY id, file_id ORDER BY {_ORDER}) = 1),
changes AS (
  SELECT *, row({_REST}) AS line FROM upserts WINDOW w AS (PARTITION BY id ORDER BY landed_at, file_id)
  QUALIFY row_number() OVER w = 1 OR lag(line) OVER w IS DISTINCT FROM line)
SELECT id, row_number() OVER w AS version, {_REST}, file_id, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY id ORDER BY landed_at, file_id)"""

_IS_DATE = "regexp_full_match(v, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(v, '%d-%m-%Y') IS NOT NULL"

REGISTERED_TYPE_HISTORY_SQL = f"""WITH texts AS (
  UNPIVOT (SELECT landed_at, file_id, {FIELDS} FROM ledger_lines) ON {FIELDS} INTO NAME column_name VALUE v),
landings AS (
  SELECT column_name, landed_at, file_id,
         bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS i,
         bool_and(regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?')) AS d, bool_and({_IS_DATE}) AS t
  FROM texts GROUP BY ALL),
types AS (
  SELECT *, CASE WHEN bool_and(i) OVER w THEN 'int' WHEN bool_and(d) OVER w THEN 'double'
                 WHEN bool_and(t) OVER w THEN 'date' ELSE 'string' END AS new_type
  FROM landings WINDOW w AS (PARTITION BY column_name ORDER BY landed_at, file_id))
SELECT file_id, landed_at, column_name, lag(new_type) OVER w AS old_type, new_type
FROM types WINDOW w AS (PARTITION BY column_name ORDER BY landed_at, file_id)
QUALIFY old_type IS DISTINCT FROM new_type"""

_READS = "regexp_full_match(trim({}), '-?[0-9]+(\\.[0-9]+)?')"

QUALITY_RESULTS_HISTORY_SQL = f"""WITH landings AS (
  SELECT DISTINCT source_file, landed_at, file_id, CAST(date_trunc('month', landed_at) AS DATE) AS month FROM ledger_lines),
months AS (SELECT DISTINCT month AS run_month FROM landings),
in_force AS (
  SELECT run_month, file_id FROM months JOIN landings ON month <= run_month
  QUALIFY row_number() OVER (PARTITION BY run_month, source_file ORDER BY landed_at DESC, file_id DESC) = 1),
result AS (
  SELECT run_month, country, product, count(*) FILTER (WHERE {_READS.format('sales')}) AS s,
         count(*) FILTER (WHERE {_READS.format('profit')}) AS p
  FROM in_force JOIN ledger_lines USING (file_id) GROUP BY ALL),
observed AS (
  SELECT run_month, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS country,
         count(*) FILTER (WHERE product IS NULL) AS product, count(*) FILTER (WHERE s = 0) AS total_sales,
         count(*) FILTER (WHERE p = 0) AS sum_profit, count(*) FILTER (WHERE p = 0) AS avg_profit
  FROM result GROUP BY run_month)
SELECT run_month, 'observation' AS kind, name, CAST(value AS DOUBLE) AS value, CAST(NULL AS BOOLEAN) AS passed
FROM (UNPIVOT observed ON rows, country, product, total_sales, sum_profit, avg_profit INTO NAME name VALUE value)
UNION ALL SELECT run_month, 'rule', 'ColumnCount > 0', 5.0, true FROM months"""

PRODUCT_PRICE_OUTLIERS_SQL = f"""WITH {CURRENT}, priced AS (
  SELECT id, product, {amount('sale_price')} AS price, min(file_id) AS file_id FROM current
  WHERE segment IS NOT NULL AND country IS NOT NULL AND product IS NOT NULL AND {amount('sales')} IS NOT NULL
  GROUP BY {FIELDS}),
ordered AS (
  SELECT product, price, row_number() OVER (PARTITION BY product ORDER BY price) AS place, count(*) OVER (PARTITION BY product) AS n
  FROM priced WHERE price IS NOT NULL),
medians AS (SELECT product, CAST(sum(price) AS DECIMAL(34,2)) * CAST(2 // count(*) AS DECIMAL(1,0)) AS twice FROM ordered
            WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY product)
SELECT id, product, price AS sale_price, CAST(twice AS DOUBLE) / 2 AS median_price, file_id
FROM priced JOIN medians USING (product) WHERE abs(2 * price - twice) > twice / 2"""
