"""DuckDB SQL stating what each monitoring report returns.

Alarm states are stated here with a self-join over each series' periods,
an independent formulation from the copy-forward aggregation used on Spark.
"""

from __future__ import annotations

DISTINCT_SAMPLES = """samples AS (
  SELECT * FROM metric_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)"""

ALL_RULES = "rules AS (SELECT * FROM alarm_rules)"

CPU_RULE = """rules AS (
  SELECT 'cpu_high_5min' AS alarm_name, 'compute' AS namespace, 'cpu_utilization' AS metric_name,
         'Average' AS statistic, 300 AS period_seconds, 2 AS evaluation_periods,
         80.0 AS threshold, true AS sends_ok)"""

STORAGE_RULE = """rules AS (
  SELECT 'bucket_size_daily' AS alarm_name, 'storage' AS namespace,
         'bucket_size_bytes' AS metric_name, 'Maximum' AS statistic, 86400 AS period_seconds,
         1 AS evaluation_periods, 1000000000.0 AS threshold, false AS sends_ok)"""


def alarm_ctes(rules: str) -> str:
    """CTEs ``periods``, ``states`` and ``transitions`` for the given rules CTE."""
    return f"""{DISTINCT_SAMPLES}, {rules},
tagged AS (
  SELECT r.alarm_name, r.statistic, r.period_seconds AS ps, r.evaluation_periods AS n,
         r.threshold AS th, r.sends_ok, s.resource, s.storage_type, s.value, s.sample_id,
         epoch_us(s.ts) // (CAST(r.period_seconds AS BIGINT) * 1000000) AS idx
  FROM samples s JOIN rules r ON s.namespace = r.namespace AND s.metric_name = r.metric_name
  WHERE s.value IS NOT NULL),
periods AS (
  SELECT alarm_name, resource, storage_type, idx, any_value(ps) AS ps, any_value(n) AS n,
         any_value(th) AS th, any_value(sends_ok) AS sends_ok, count(value) AS samples,
         avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
         CASE any_value(statistic) WHEN 'Average' THEN avg(value)
                                   WHEN 'Maximum' THEN max(value) END AS value
  FROM tagged GROUP BY alarm_name, resource, storage_type, idx),
windowed AS (
  SELECT a.alarm_name, a.resource, a.storage_type, a.idx, a.ps, a.n, a.sends_ok, a.value,
         count(*) AS cnt, count(*) FILTER (WHERE b.value > b.th) AS br
  FROM periods a JOIN periods b
    ON a.alarm_name = b.alarm_name AND a.resource = b.resource
   AND a.storage_type IS NOT DISTINCT FROM b.storage_type
   AND b.idx > a.idx - a.n AND b.idx <= a.idx
  GROUP BY ALL),
states AS (
  SELECT *, CASE WHEN cnt < n THEN 'INSUFFICIENT_DATA' WHEN br = n THEN 'ALARM' ELSE 'OK' END
            AS state, to_timestamp(idx * ps) AS period_start
  FROM windowed),
transitions AS (
  SELECT a.*, coalesce(b.state, 'INSUFFICIENT_DATA') AS previous_state
  FROM states a LEFT JOIN states b
    ON a.alarm_name = b.alarm_name AND a.resource = b.resource
   AND a.storage_type IS NOT DISTINCT FROM b.storage_type AND b.idx = a.idx - 1
  WHERE (a.state = 'ALARM' OR (a.state = 'OK' AND a.sends_ok))
    AND a.state <> coalesce(b.state, 'INSUFFICIENT_DATA'))"""


ALARM_STATES_SQL = f"""WITH {alarm_ctes(ALL_RULES)}
SELECT alarm_name, resource, storage_type, period_start, value, state FROM states"""

ALARM_TRANSITIONS_SQL = f"""WITH {alarm_ctes(ALL_RULES)}
SELECT alarm_name, resource, storage_type, period_start, state, value FROM transitions"""

ALARM_RULE_BACKTEST_SQL = f"""WITH {alarm_ctes(ALL_RULES)},
settings AS (
  SELECT alarm_name, threshold * p / 100 AS th, p AS threshold_percent, n AS evaluation_periods
  FROM rules, range(50, 151, 10) a(p), range(1, 6) b(n)),
held AS (
  SELECT s.alarm_name, threshold_percent, evaluation_periods, a.resource, a.storage_type, a.idx
  FROM settings s JOIN periods a ON s.alarm_name = a.alarm_name
  JOIN periods b ON a.alarm_name = b.alarm_name AND a.resource = b.resource AND a.storage_type IS NOT DISTINCT FROM b.storage_type
   AND b.idx > a.idx - evaluation_periods AND b.idx <= a.idx AND b.value > s.th
  GROUP BY ALL HAVING count(*) = evaluation_periods),
starts AS (
  SELECT *, coalesce(lag(idx) OVER (PARTITION BY alarm_name, threshold_percent, evaluation_periods, resource, storage_type
                                    ORDER BY idx) <> idx - 1, true) AS raised
  FROM held)
SELECT alarm_name, threshold_percent, evaluation_periods, count(*) FILTER (WHERE raised) AS alarms,
       count(idx) AS alarm_periods, count(DISTINCT resource) AS resources
FROM settings LEFT JOIN starts USING (alarm_name, threshold_percent, evaluation_periods) GROUP BY ALL"""

ALARM_ERROR_CONTEXT_SQL = f"""WITH {alarm_ctes(ALL_RULES)}, errors AS (
  SELECT * FROM log_records WHERE upper(trim(level)) = 'ERROR' QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
raised AS (
  SELECT alarm_name, resource, storage_type, period_start, to_timestamp((idx - n + 1) * ps) AS build_up_start,
         to_timestamp((idx + 1) * ps) AS build_up_end
  FROM transitions WHERE state = 'ALARM')
SELECT alarm_name, resource, storage_type, period_start, build_up_start, count(record_id) AS errors,
       count(DISTINCT stream_name) AS runs, min(ts) AS first_error_ts
FROM raised LEFT JOIN errors ON ts >= build_up_start AND ts < build_up_end GROUP BY ALL"""

CPU_ALARM_JOB_SQL = f"""WITH {alarm_ctes(CPU_RULE)}
SELECT resource, period_start, state, value FROM transitions"""

STORAGE_ALARM_JOB_SQL = f"""WITH {alarm_ctes(STORAGE_RULE)}
SELECT resource, storage_type, period_start, state, value FROM transitions"""

METRIC_PERIOD_STATISTICS_SQL = f"""WITH {alarm_ctes(ALL_RULES)}
SELECT alarm_name, resource, storage_type, to_timestamp(idx * ps) AS period_start, samples,
       mean_value, min_value, max_value FROM periods"""

INSUFFICIENT_DATA_SPANS_SQL = f"""WITH {alarm_ctes(ALL_RULES)}, g AS (
  SELECT *, lag(idx) OVER (PARTITION BY alarm_name, resource, storage_type ORDER BY idx) AS prev
  FROM periods)
SELECT alarm_name, resource, storage_type, to_timestamp((prev + 1) * ps) AS gap_start,
       to_timestamp(idx * ps) AS gap_end, idx - prev - 1 AS empty_periods
FROM g WHERE idx - prev > 1"""

CPU_INSTANCE_DAILY_ALARM_TIME_SQL = f"""WITH {alarm_ctes(ALL_RULES)}, c AS (
  SELECT resource, CAST(period_start AS DATE) AS day,
         count(*) FILTER (WHERE state = 'ALARM') AS alarm_periods,
         count(*) FILTER (WHERE state = 'OK') AS ok_periods,
         count(*) FILTER (WHERE state = 'INSUFFICIENT_DATA') AS insufficient_periods
  FROM states WHERE alarm_name IN (SELECT alarm_name FROM alarm_rules
                                   WHERE metric_name = 'cpu_utilization')
  GROUP BY ALL)
SELECT *, alarm_periods / (alarm_periods + ok_periods + insufficient_periods) AS alarm_share FROM c"""

LATE_METRIC_SAMPLES_SQL = f"""WITH {DISTINCT_SAMPLES}, t AS (
  SELECT r.alarm_name, s.sample_id, s.resource, s.ts, s.received_at,
         (epoch_us(s.received_at)
          - (epoch_us(s.ts) // (CAST(r.period_seconds AS BIGINT) * 1000000) + 1) * CAST(r.period_seconds AS BIGINT) * 1000000)
         / 1000000.0 AS lateness_seconds
  FROM samples s JOIN alarm_rules r ON s.namespace = r.namespace AND s.metric_name = r.metric_name)
SELECT * FROM t WHERE lateness_seconds >= 0"""

CPU_VALUES = f"""{DISTINCT_SAMPLES}, cpu AS (
  SELECT * FROM samples WHERE namespace = 'compute' AND metric_name = 'cpu_utilization'
                          AND value IS NOT NULL)"""

HOURLY_CPU_PROFILE_SQL = f"""WITH {CPU_VALUES}
SELECT resource, date_trunc('hour', ts) AS hour, count(value) AS samples, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM cpu GROUP BY ALL"""

CPU_SPIKE_EPISODES_SQL = f"""WITH {CPU_VALUES}, o AS (
  SELECT resource, ts, sample_id, value, value > 80 AS high,
         lag(ts) OVER w AS pts, lag(value > 80) OVER w AS phigh
  FROM cpu WINDOW w AS (PARTITION BY resource ORDER BY ts, sample_id)),
st AS (
  SELECT *, CASE WHEN high AND NOT coalesce(phigh AND epoch_us(ts) - epoch_us(pts) <= 300000000,
                                            false) THEN 1 ELSE 0 END AS start FROM o),
e AS (
  SELECT *, sum(start) OVER (PARTITION BY resource ORDER BY ts, sample_id
                             ROWS UNBOUNDED PRECEDING) AS ep FROM st)
SELECT resource, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples, max(value) AS peak
FROM e WHERE high GROUP BY resource, ep"""

BUCKET_DAILY_GROWTH_SQL = f"""WITH {DISTINCT_SAMPLES}, d AS (
  SELECT resource, storage_type, CAST(ts AS DATE) AS day, max(value) AS max_bytes
  FROM samples WHERE namespace = 'storage' AND metric_name = 'bucket_size_bytes'
                 AND value IS NOT NULL GROUP BY ALL)
SELECT a.resource, a.storage_type, a.day, a.max_bytes, b.max_bytes AS previous_max_bytes,
       a.max_bytes - b.max_bytes AS growth_bytes
FROM d a LEFT JOIN d b ON a.resource = b.resource
  AND a.storage_type IS NOT DISTINCT FROM b.storage_type AND b.day = a.day - 1"""

DISTINCT_RECORDS = """records AS (
  SELECT * FROM log_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1)"""

POLICY = """policed AS (
  SELECT l.*, p.retention_days,
         coalesce(l.ts < TIMESTAMPTZ '2024-03-20 00:00:00+00' - to_days(p.retention_days), false)
         AS expired
  FROM log_records l LEFT JOIN retention_policies p ON l.log_group = p.log_group)"""

LOG_RETENTION_JOB_SQL = f"""WITH {POLICY}
SELECT record_id, log_group, stream_name, ts, ingested_at, level, message
FROM policed WHERE NOT expired"""

EXPIRED_LOG_RECORDS_SQL = f"""WITH {POLICY}
SELECT record_id, log_group, stream_name, ts, ingested_at, level, message
FROM policed WHERE expired"""

LOG_RETENTION_PREVIEW_SQL = f"""WITH {POLICY}
SELECT log_group, any_value(retention_days) AS retention_days,
       count(*) FILTER (WHERE NOT expired) AS kept, count(*) FILTER (WHERE expired) AS expired,
       min(ts) FILTER (WHERE NOT expired) AS oldest_kept_ts
FROM policed GROUP BY log_group"""

RETENTION_STORAGE_SAVINGS_SQL = f"""WITH {POLICY}
SELECT log_group, any_value(retention_days) AS retention_days,
       count(*) FILTER (WHERE expired) AS expired_rows,
       coalesce(sum(strlen(message)) FILTER (WHERE expired), 0) AS freed_bytes,
       coalesce(sum(strlen(message)) FILTER (WHERE NOT expired), 0) AS kept_bytes,
       CASE WHEN sum(strlen(message)) > 0
            THEN round(coalesce(sum(strlen(message)) FILTER (WHERE expired), 0)
                       / sum(strlen(message)), 4) END AS freed_share
FROM policed GROUP BY log_group"""

LOG_LEVEL_COUNTS_SQL = f"""WITH {DISTINCT_RECORDS}
SELECT log_group, date_trunc('hour', ts) AS hour, level, count(*) AS records
FROM records GROUP BY ALL"""

ERROR_SIGNATURES_SQL = f"""WITH {DISTINCT_RECORDS}
SELECT log_group,
       regexp_replace(trim(split_part(message, chr(10), 1)), '[0-9]+', '#', 'g') AS signature,
       count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM records WHERE upper(trim(level)) = 'ERROR' GROUP BY ALL"""

JOB_RUN_LOG_SUMMARY_SQL = f"""WITH {DISTINCT_RECORDS}
SELECT log_group, stream_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records,
       count(*) FILTER (WHERE upper(trim(level)) = 'WARN') AS warnings,
       count(*) FILTER (WHERE upper(trim(level)) = 'ERROR') AS errors
FROM records WHERE stream_name IS NOT NULL GROUP BY ALL"""

LOG_INGESTION_ANOMALIES_SQL = f"""WITH {DISTINCT_RECORDS}, l AS (
  SELECT record_id, log_group, ts, ingested_at,
         (epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0 AS lag_seconds FROM records)
SELECT *, CASE WHEN lag_seconds < 0 THEN 'skew' ELSE 'late' END AS kind
FROM l WHERE lag_seconds < 0 OR lag_seconds > 3600"""

JOB_RUN_OUTCOMES_SQL = r"""WITH reports AS (
  SELECT record_id, ts, regexp_extract(message, '^Job run (\S+) state: (\S+)$', 1) AS run_id,
         regexp_extract(message, '^Job run (\S+) state: (\S+)$', 2) AS state
  FROM log_records WHERE regexp_full_match(message, 'Job run \S+ state: \S+')),
finals AS (
  SELECT DISTINCT ON (run_id) run_id, state, ts FROM reports
  WHERE state IN ('SUCCEEDED', 'FAILED', 'STOPPED', 'TIMEOUT') ORDER BY run_id, ts, record_id)
SELECT r.run_id, min(r.ts) AS first_report_ts, any_value(f.state) AS final_state, any_value(f.ts) AS finished_at,
       CASE WHEN any_value(f.state) = 'SUCCEEDED' THEN 'success'
            WHEN any_value(f.state) IS NOT NULL THEN 'failure' END AS notification
FROM reports r LEFT JOIN finals f ON r.run_id = f.run_id GROUP BY r.run_id"""
