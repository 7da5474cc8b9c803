"""Reference SQL (DuckDB dialect) for the telecom queries.

Each constant states what one query returns, over the landed tables registered
as views under their own names. Tests compare the Spark jobs with these
statements. Exact half-up rounding is done in integer units:
``sign(n) * ((2*|n| + d) // (2*d))`` rounds ``n / d`` half away from zero.
"""

# Parsed, checked and deduplicated call records (as_of 2024-04-29).
CDR_SILVER_CTES = r"""
cdr_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(call_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S') END AS p_time,
    CASE WHEN regexp_full_match(call_duration_mins, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(call_duration_mins AS DECIMAL(10,2)) END AS p_dur,
    CASE WHEN regexp_full_match(charge, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(charge AS DECIMAL(12,4)) END AS p_charge
  FROM call_records
),
cdr_checked AS (
  SELECT *, list_filter([
      CASE WHEN cdr_id IS NULL OR trim(cdr_id) = '' THEN 'missing_id' END,
      CASE WHEN call_duration_mins IS NULL THEN 'null_duration' END,
      CASE WHEN p_charge < 0 THEN 'negative_charge' END,
      CASE WHEN p_date > DATE '2024-04-29' THEN 'future_date' END,
      CASE WHEN customer_id IS NULL OR NOT regexp_full_match(customer_id, 'CUST[0-9]{6}')
           THEN 'invalid_customer' END,
      CASE WHEN p_date IS NULL OR p_time IS NULL OR p_charge IS NULL
                OR (call_duration_mins IS NOT NULL AND p_dur IS NULL) THEN 'malformed' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM cdr_parsed
),
cdr_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cdr_id ORDER BY source_file) AS rn
    FROM cdr_checked WHERE len(reasons) = 0)
  WHERE rn = 1
),
cdr_silver AS (
  SELECT cdr_id, customer_id, p_date AS call_date, p_time AS call_time,
    p_dur AS call_duration_mins, call_type, destination, p_charge AS charge, status,
    roaming, source_file,
    CASE WHEN status = 'dropped' THEN 1 ELSE 0 END AS is_dropped,
    CASE WHEN status = 'missed' THEN 1 ELSE 0 END AS is_missed,
    CASE WHEN call_type = 'international' THEN 1 ELSE 0 END AS is_international,
    CASE WHEN hour(p_time) BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_peak_hour,
    CASE WHEN p_dur <> 0 THEN
      (CASE WHEN (p_charge < 0) <> (p_dur < 0) THEN -1 ELSE 1 END)
      * ((2 * abs(CAST(p_charge * 10000 AS HUGEINT)) * 100 + abs(CAST(p_dur * 100 AS HUGEINT)))
         // (2 * abs(CAST(p_dur * 100 AS HUGEINT)))) / 10000.0
    END AS revenue_per_minute
  FROM cdr_first
)"""

# Parsed, checked and deduplicated network events (as_of 2024-04-29).
EVENT_SILVER_CTES = r"""
ev_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS p_time
  FROM network_events
),
ev_checked AS (
  SELECT *, list_filter([
      CASE WHEN event_id IS NULL OR trim(event_id) = '' THEN 'missing_id' END,
      CASE WHEN customer_id IS NULL OR NOT regexp_full_match(customer_id, 'CUST[0-9]{6}')
           THEN 'invalid_customer' END,
      CASE WHEN tower_id IS NULL THEN 'missing_tower' END,
      CASE WHEN coalesce(event_type NOT IN ('dropped_call', 'poor_signal', 'data_throttle',
           'tower_outage', 'handoff_failure', 'network_congestion', 'reconnect_success'), true)
           THEN 'unknown_type' END,
      CASE WHEN coalesce(severity NOT IN ('low', 'medium', 'high', 'critical'), true)
           THEN 'unknown_severity' END,
      CASE WHEN p_date > DATE '2024-04-29' THEN 'future_date' END,
      CASE WHEN p_date IS NULL OR p_time IS NULL THEN 'malformed' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM ev_parsed
),
ev_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_file) AS rn
    FROM ev_checked WHERE len(reasons) = 0)
  WHERE rn = 1
),
events_silver AS (
  SELECT event_id, customer_id, tower_id, p_time AS "timestamp", p_date AS event_date,
    event_type, signal_strength, data_speed_mbps, resolution, duration_secs, severity,
    source_file,
    CASE WHEN event_type = 'dropped_call' THEN 1 ELSE 0 END AS is_dropped_call,
    CASE WHEN event_type = 'tower_outage' THEN 1 ELSE 0 END AS is_outage,
    CASE WHEN severity = 'critical' THEN 1 ELSE 0 END AS is_critical
  FROM ev_first
)"""

CDR_SILVER_SQL = f"WITH {CDR_SILVER_CTES}\nSELECT * FROM cdr_silver"

EVENTS_SILVER_SQL = f"WITH {EVENT_SILVER_CTES}\nSELECT * FROM events_silver"

CDR_QUARANTINE_SQL = f"""WITH {CDR_SILVER_CTES}
SELECT cdr_id, customer_id, call_date, call_time, call_duration_mins, call_type,
  destination, charge, status, roaming, source_file, reasons
FROM cdr_checked WHERE len(reasons) > 0"""

EVENTS_QUARANTINE_SQL = f"""WITH {EVENT_SILVER_CTES}
SELECT event_id, customer_id, tower_id, "timestamp", event_date, event_type,
  signal_strength, data_speed_mbps, resolution, duration_secs, severity, source_file, reasons
FROM ev_checked WHERE len(reasons) > 0"""

# Per (day, customer) snapshot measures over all days, in exact integer units.
SNAPSHOT_CTES = r"""
calls AS (
  SELECT call_date AS snapshot_date, customer_id,
    count(cdr_id) AS total_calls,
    CAST(sum(call_duration_mins) AS DOUBLE) AS total_call_mins,
    sum(CAST(call_duration_mins * 100 AS HUGEINT)) AS dur_units,
    count(call_duration_mins) AS dur_n,
    sum(CAST(charge * 10000 AS HUGEINT)) AS charge_units,
    CAST(sum(is_dropped) AS BIGINT) AS dropped_calls,
    CAST(sum(is_missed) AS BIGINT) AS missed_calls,
    CAST(sum(is_international) AS BIGINT) AS international_calls,
    CAST(sum(is_peak_hour) AS BIGINT) AS peak_hour_calls,
    sum(CAST(round(revenue_per_minute * 10000) AS HUGEINT)) AS rpm_units,
    count(revenue_per_minute) AS rpm_n
  FROM cdr_silver GROUP BY ALL
),
evs AS (
  SELECT event_date AS snapshot_date, customer_id,
    count(event_id) AS total_events,
    CAST(sum(is_dropped_call) AS BIGINT) AS network_drops,
    CAST(sum(is_outage) AS BIGINT) AS tower_outages,
    CAST(sum(is_critical) AS BIGINT) AS critical_events,
    sum(CAST(signal_strength AS HUGEINT)) AS sig_sum, count(signal_strength) AS sig_n,
    sum(CAST(round(data_speed_mbps * 100000000) AS HUGEINT)) AS speed_units,
    count(data_speed_mbps) AS speed_n,
    count(DISTINCT tower_id) AS towers_used
  FROM events_silver GROUP BY ALL
),
joined AS (
  SELECT c.*,
    coalesce(e.total_events, 0) AS total_events,
    coalesce(e.network_drops, 0) AS network_drops,
    coalesce(e.tower_outages, 0) AS tower_outages,
    coalesce(e.critical_events, 0) AS critical_events,
    coalesce(CASE WHEN e.sig_n > 0 THEN sign(e.sig_sum) * ((2 * abs(e.sig_sum) * 100 + e.sig_n)
      // (2 * e.sig_n)) / 100.0 END, 0) AS avg_signal_strength,
    coalesce(CASE WHEN e.speed_n > 0 THEN sign(e.speed_units) * ((2 * abs(e.speed_units)
      + e.speed_n * 1000000) // (2 * e.speed_n * 1000000)) / 100.0 END, 0) AS avg_data_speed,
    coalesce(e.towers_used, 0) AS towers_used
  FROM calls c LEFT JOIN evs e USING (snapshot_date, customer_id)
),
rated AS (
  SELECT *,
    (2 * dropped_calls * 10000 + total_calls) // (2 * total_calls) AS drop_units,
    (2 * missed_calls * 10000 + total_calls) // (2 * total_calls) AS missed_units
  FROM joined
),
scored AS (
  SELECT *,
    sign(4 * drop_units + 300 * (critical_events + network_drops))
      * ((2 * abs(4 * drop_units + 300 * (critical_events + network_drops)) + 10) // 20)
      AS score_units
  FROM rated
),
snapshot AS (
  SELECT snapshot_date, customer_id, total_calls, total_call_mins,
    sign(dur_units) * ((2 * abs(dur_units) + dur_n) // (2 * dur_n)) / 100.0 AS avg_call_duration,
    charge_units / 10000.0 AS total_charges,
    dropped_calls, missed_calls, international_calls, peak_hour_calls,
    CASE WHEN rpm_n > 0 THEN sign(rpm_units) * ((2 * abs(rpm_units) + rpm_n) // (2 * rpm_n))
      / 10000.0 END AS avg_revenue_per_min,
    total_events, network_drops, tower_outages, critical_events,
    avg_signal_strength, avg_data_speed, towers_used,
    drop_units / 100.0 AS drop_rate_pct,
    missed_units / 100.0 AS missed_rate_pct,
    sign(charge_units) * ((2 * abs(charge_units) + total_calls) // (2 * total_calls))
      / 10000.0 AS avg_charge_per_call,
    score_units / 100.0 AS churn_risk_score,
    CASE WHEN score_units >= 1500 THEN 'high' WHEN score_units >= 700 THEN 'medium'
      ELSE 'low' END AS churn_risk_label,
    CASE WHEN charge_units >= 500000 THEN 1 ELSE 0 END AS is_high_value,
    CAST(100 - 2 * network_drops - 5 * critical_events AS DOUBLE) AS network_health_score
  FROM scored
)"""

TELECOM_CTES = f"{CDR_SILVER_CTES},\n{EVENT_SILVER_CTES},\n{SNAPSHOT_CTES}"

CUSTOMER_SNAPSHOT_SQL = f"""WITH {TELECOM_CTES}
SELECT *, TIMESTAMP '2024-04-11 06:00:00' AS pipeline_updated_at
FROM snapshot WHERE snapshot_date = DATE '2024-04-10'"""


# Business days of the bundled data.
DAYS_CTE = """days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-30', INTERVAL 1 DAY) t(d)
)"""

READINESS_CTES = DAYS_CTE + r""",
log_days AS (
  SELECT run_date,
    bool_or(pipeline = 'cdr') AS has_cdr,
    bool_or(pipeline = 'events') AS has_events,
    max(CASE WHEN pipeline = 'cdr' THEN is_processed END) AS cdr_processed
  FROM run_log GROUP BY run_date
),
readiness AS (
  SELECT d.run_date,
    CASE WHEN NOT coalesce(l.has_cdr, false) THEN 'WAITING_FOR_CDR'
         WHEN NOT coalesce(l.has_events, false) THEN 'WAITING_FOR_EVENTS'
         WHEN l.cdr_processed = 1 THEN 'ALREADY_PROCESSED'
         ELSE 'READY' END AS status
  FROM days d LEFT JOIN log_days l USING (run_date)
)"""

GOLD_READINESS_SQL = f"WITH {READINESS_CTES}\nSELECT run_date, status FROM readiness"

RUNLOG_LATEST_SQL = """SELECT pipeline, run_date, max(is_processed) AS is_processed,
  max(logged_at) AS logged_at
FROM run_log GROUP BY pipeline, run_date"""

RUNLOG_APPEND_LANDED_SQL = """SELECT pipeline, run_date, is_processed, logged_at FROM run_log
UNION ALL
SELECT 'cdr', DATE '2024-04-29', 0, TIMESTAMPTZ '2024-04-30 06:00:00+00'"""

RUNLOG_MARK_PROCESSED_SQL = """SELECT pipeline, run_date,
  CASE WHEN run_date = DATE '2024-04-27' THEN 1 ELSE is_processed END AS is_processed,
  CASE WHEN run_date = DATE '2024-04-27' THEN TIMESTAMPTZ '2024-04-30 06:00:00+00'
       ELSE logged_at END AS logged_at
FROM run_log"""

GOLD_DAILY_REFRESH_SQL = f"""WITH {TELECOM_CTES},
{READINESS_CTES}
SELECT *, TIMESTAMP '2024-04-30 06:00:00' AS pipeline_updated_at FROM snapshot
WHERE snapshot_date IN (SELECT run_date FROM readiness WHERE status = 'READY')"""

LATE_DAY_REPROCESS_SQL = f"""WITH {TELECOM_CTES},
reopened AS (
  SELECT run_date FROM run_log GROUP BY run_date
  HAVING max(CASE WHEN pipeline = 'cdr' THEN is_processed END) = 1
     AND max(CASE WHEN is_processed = 0 THEN logged_at END)
         > max(CASE WHEN is_processed = 1 THEN logged_at END)
)
SELECT *, TIMESTAMP '2024-04-30 06:00:00' AS pipeline_updated_at FROM snapshot
WHERE snapshot_date IN (SELECT run_date FROM reopened)"""

SNAPSHOT_UPSERT_SQL = f"""WITH {TELECOM_CTES},
target AS (
  SELECT *, TIMESTAMP '2024-04-10 06:00:00' AS pipeline_updated_at FROM snapshot
  WHERE snapshot_date IN (DATE '2024-04-08', DATE '2024-04-09')
),
source AS (
  SELECT *, TIMESTAMP '2024-04-11 06:00:00' AS pipeline_updated_at FROM snapshot
  WHERE snapshot_date IN (DATE '2024-04-09', DATE '2024-04-10')
)
SELECT * FROM target t
WHERE NOT EXISTS (SELECT 1 FROM source s
                  WHERE s.customer_id = t.customer_id AND s.snapshot_date = t.snapshot_date)
UNION ALL SELECT * FROM source"""

BACKFILL_CTES = f"""{TELECOM_CTES},
backfill AS (
  SELECT *, TIMESTAMP '2024-04-30 06:00:00' AS pipeline_updated_at FROM snapshot
  WHERE snapshot_date BETWEEN DATE '2024-03-01' AND DATE '2024-04-29'
)"""

CHURN_SNAPSHOT_BACKFILL_SQL = f"WITH {BACKFILL_CTES}\nSELECT * FROM backfill"

CHURN_BAND_COUNTS_DAILY_SQL = f"""WITH {BACKFILL_CTES},
bands AS (
  SELECT snapshot_date, churn_risk_label, count(*) AS customers,
    count(*) FILTER (WHERE is_high_value = 1) AS high_value_customers,
    sum(CAST(round(churn_risk_score * 100) AS HUGEINT)) AS score_units
  FROM backfill GROUP BY ALL
)
SELECT snapshot_date, churn_risk_label, customers, high_value_customers,
  sign(score_units) * ((2 * abs(score_units) + customers) // (2 * customers)) / 100.0
    AS avg_churn_risk_score
FROM bands"""

CHURN_WATCHLIST_SQL = f"""WITH {BACKFILL_CTES}
SELECT snapshot_date, customer_id, churn_risk_score, total_charges, drop_rate_pct,
  network_drops, critical_events
FROM backfill WHERE churn_risk_label = 'high' AND is_high_value = 1"""

GOLD_AUDIT_COUNTS_SQL = f"""WITH {TELECOM_CTES}
SELECT 'cdr_silver_rows' AS measure, count(*) AS value FROM cdr_silver
UNION ALL SELECT 'cdr_day_rows', count(*) FROM cdr_silver WHERE call_date = DATE '2024-04-10'
UNION ALL SELECT 'events_silver_rows', count(*) FROM events_silver
UNION ALL SELECT 'events_day_rows', count(*) FROM events_silver
  WHERE event_date = DATE '2024-04-10'
UNION ALL SELECT 'gold_rows', count(*) FROM snapshot WHERE snapshot_date = DATE '2024-04-10'
UNION ALL SELECT 'merged_day_rows', count(*) FROM snapshot
  WHERE snapshot_date = DATE '2024-04-10'"""

REQUIRE_FEEDS_PRESENT_SQL = f"""WITH {CDR_SILVER_CTES},
{EVENT_SILVER_CTES},
{DAYS_CTE},
c AS (SELECT call_date AS run_date, count(*) AS n FROM cdr_silver GROUP BY 1),
e AS (SELECT event_date AS run_date, count(*) AS n FROM events_silver GROUP BY 1)
SELECT d.run_date AS business_date, coalesce(c.n, 0) AS cdr_rows,
  coalesce(e.n, 0) AS event_rows, coalesce(c.n, 0) > 0 AND coalesce(e.n, 0) > 0 AS ok
FROM days d LEFT JOIN c USING (run_date) LEFT JOIN e USING (run_date)"""

CUSTOMER_USAGE_MONTHLY_SQL = f"""WITH {CDR_SILVER_CTES}
SELECT customer_id, CAST(date_trunc('month', call_date) AS DATE) AS month,
  count(*) AS calls, count(DISTINCT call_date) AS active_days,
  sum(call_duration_mins) AS total_call_mins, sum(charge) AS total_charges,
  CAST(sum(is_dropped) AS BIGINT) AS dropped_calls,
  CAST(sum(is_missed) AS BIGINT) AS missed_calls,
  CAST(sum(is_international) AS BIGINT) AS international_calls,
  count(*) FILTER (WHERE roaming = 1) AS roaming_calls
FROM cdr_silver GROUP BY ALL"""

TOWER_DAILY_HEALTH_SQL = f"""WITH {EVENT_SILVER_CTES},
t AS (
  SELECT event_date, tower_id, count(*) AS events, count(DISTINCT customer_id) AS customers,
    CAST(sum(is_dropped_call) AS BIGINT) AS network_drops,
    CAST(sum(is_outage) AS BIGINT) AS tower_outages,
    CAST(sum(is_critical) AS BIGINT) AS critical_events,
    sum(CAST(signal_strength AS HUGEINT)) AS sig_sum, count(signal_strength) AS sig_n,
    sum(CAST(round(data_speed_mbps * 100000000) AS HUGEINT)) AS speed_units,
    count(data_speed_mbps) AS speed_n
  FROM events_silver GROUP BY ALL
)
SELECT event_date, tower_id, events, customers, network_drops, tower_outages, critical_events,
  CASE WHEN sig_n > 0 THEN sign(sig_sum) * ((2 * abs(sig_sum) * 100 + sig_n) // (2 * sig_n))
    / 100.0 END AS avg_signal_strength,
  CASE WHEN speed_n > 0 THEN sign(speed_units) * ((2 * abs(speed_units) + speed_n * 1000000)
    // (2 * speed_n * 1000000)) / 100.0 END AS avg_data_speed
FROM t"""

EVENT_ONLY_CUSTOMERS_SQL = f"""WITH {CDR_SILVER_CTES},
{EVENT_SILVER_CTES}
SELECT event_date, customer_id, count(*) AS events,
  CAST(sum(is_dropped_call) AS BIGINT) AS network_drops,
  CAST(sum(is_critical) AS BIGINT) AS critical_events
FROM events_silver e
WHERE NOT EXISTS (SELECT 1 FROM cdr_silver c
                  WHERE c.call_date = e.event_date AND c.customer_id = e.customer_id)
GROUP BY ALL"""

FILE_DATE_SQL = r"""CAST(try_strptime(regexp_extract(source_file,
  '^([^_/]+)_([0-9]{8})_([0-9]+)\.[A-Za-z]+$', 2), '%Y%m%d') AS DATE)"""

CDR_QUALITY_DAILY_SQL = f"""WITH {CDR_SILVER_CTES},
per_day AS (
  SELECT {FILE_DATE_SQL} AS file_date, reasons FROM cdr_checked
),
rules AS (SELECT unnest(['missing_id', 'null_duration', 'negative_charge', 'future_date',
                         'invalid_customer', 'malformed']) AS reason)
SELECT p.file_date, r.reason, count(*) FILTER (WHERE list_contains(p.reasons, r.reason))
    AS failed_rows, count(*) AS total_rows
FROM per_day p CROSS JOIN rules r GROUP BY ALL"""

EVENTS_QUALITY_DAILY_SQL = f"""WITH {EVENT_SILVER_CTES},
per_day AS (
  SELECT {FILE_DATE_SQL} AS file_date, reasons FROM ev_checked
),
rules AS (SELECT unnest(['missing_id', 'invalid_customer', 'missing_tower', 'unknown_type',
                         'unknown_severity', 'future_date', 'malformed']) AS reason)
SELECT p.file_date, r.reason, count(*) FILTER (WHERE list_contains(p.reasons, r.reason))
    AS failed_rows, count(*) AS total_rows
FROM per_day p CROSS JOIN rules r GROUP BY ALL"""

CDR_FILE_LINEAGE_SQL = rf"""SELECT source_file,
  nullif(regexp_extract(source_file, '^([^_]*)_', 1), '') AS feed,
  {FILE_DATE_SQL} AS file_date,
  TRY_CAST(regexp_extract(source_file, '^([^_/]+)_([0-9]{{8}})_([0-9]+)\.[A-Za-z]+$', 3)
    AS INTEGER) AS file_region,
  count(*) AS row_count, count(DISTINCT cdr_id) AS distinct_calls,
  count(DISTINCT customer_id) AS customers
FROM call_records GROUP BY source_file"""

DUPLICATE_RESEND_REPORT_SQL = """SELECT cdr_id, count(*) AS copies,
  count(DISTINCT source_file) AS files, min(source_file) AS first_file,
  max(source_file) AS last_file
FROM call_records GROUP BY cdr_id HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {CDR_SILVER_CTES},
lagged AS (
  SELECT {FILE_DATE_SQL} AS file_date, CAST({FILE_DATE_SQL} - p_date AS INTEGER) AS lag_days
  FROM cdr_parsed WHERE p_date IS NOT NULL
)
SELECT file_date, lag_days, count(*) AS row_count FROM lagged
WHERE lag_days <> 0 GROUP BY ALL"""


# File date and region carried in a landed file name such as cdr_20240301_001.csv.
FILE_LINEAGE_COLUMNS = """source_file,
  try_strptime(regexp_extract(source_file, '^[^_/]+_([0-9]{8})_[0-9]+\\.[A-Za-z]+$', 1),
               '%Y%m%d')::date AS file_date,
  try_cast(regexp_extract(source_file, '^[^_/]+_[0-9]{8}_([0-9]+)\\.[A-Za-z]+$', 1) AS int)
    AS file_region"""

CDR_BRONZE_SQL = f"""SELECT cdr_id, customer_id, call_date, call_time, call_duration_mins,
  call_type, destination, charge, status, roaming, {FILE_LINEAGE_COLUMNS}
FROM call_records"""

EVENTS_BRONZE_SQL = f"""SELECT event_id, customer_id, tower_id, timestamp, event_date,
  event_type, signal_strength, data_speed_mbps, resolution, duration_secs, severity,
  {FILE_LINEAGE_COLUMNS}
FROM network_events"""


def _archive(bronze_sql: str) -> str:
    return f"""SELECT * EXCLUDE (file_date, file_region), year(file_date)::int AS year,
  month(file_date)::int AS month, day(file_date)::int AS day
FROM ({bronze_sql})"""


CDR_ARCHIVE_BY_MONTH_SQL = _archive(CDR_BRONZE_SQL)

EVENTS_ARCHIVE_BY_MONTH_SQL = _archive(EVENTS_BRONZE_SQL)

LANDED_FILES_SQL = f"""SELECT 'cdr' AS feed, {FILE_LINEAGE_COLUMNS}, count(*) AS row_count
FROM call_records GROUP BY ALL
UNION ALL
SELECT 'events' AS feed, {FILE_LINEAGE_COLUMNS}, count(*) AS row_count
FROM network_events GROUP BY ALL"""

CHURN_SCORE_TREND_SQL = f"""WITH {BACKFILL_CTES}
SELECT customer_id, snapshot_date, churn_risk_score,
  lag(snapshot_date) OVER w AS previous_date,
  lag(churn_risk_score) OVER w AS previous_score,
  round(churn_risk_score - lag(churn_risk_score) OVER w, 2) AS score_change
FROM backfill
WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)"""

OUTAGE_CALL_IMPACT_SQL = f"""WITH {TELECOM_CTES},
hit AS (
  SELECT DISTINCT event_date AS day, tower_id, customer_id FROM events_silver WHERE is_outage = 1
),
day_calls AS (
  SELECT call_date AS day, customer_id, count(*) AS calls, sum(is_dropped) AS dropped
  FROM cdr_silver GROUP BY call_date, customer_id
)
SELECT h.day AS event_date, h.tower_id, count(*) AS customers_hit,
  count(c.calls) AS customers_calling, CAST(coalesce(sum(c.calls), 0) AS BIGINT) AS calls,
  CAST(coalesce(sum(c.dropped), 0) AS BIGINT) AS dropped_calls
FROM hit h LEFT JOIN day_calls c ON c.day = h.day AND c.customer_id = h.customer_id
GROUP BY h.day, h.tower_id"""

CHURN_RISK_FORECAST_SQL = f"""WITH {BACKFILL_CTES},
customers AS (
  SELECT customer_id, count(*) AS days, avg(churn_risk_score) AS mean, var_pop(churn_risk_score) AS variance
  FROM backfill WHERE snapshot_date <= DATE '2024-04-22' GROUP BY customer_id
),
week AS (
  SELECT customer_id, avg(churn_risk_score) AS actual_score FROM backfill
  WHERE snapshot_date BETWEEN DATE '2024-04-23' AND DATE '2024-04-29' GROUP BY customer_id
),
whole AS (
  SELECT sum(days * mean) / sum(days) AS grand, sum(days * variance) / (sum(days) - count(*)) AS within,
    count(*) AS n, sum(days) AS total, sum(days * days) AS squares FROM customers
),
spread AS (
  SELECT any_value(grand) AS grand, any_value(within) AS within,
    greatest(0, (sum(days * (mean - grand) ** 2) - (any_value(n) - 1) * any_value(within))
      / (any_value(total) - any_value(squares) / any_value(total))) AS between_customers
  FROM customers, whole
)
SELECT c.customer_id,
  grand + days * between_customers / (days * between_customers + within) * (mean - grand) AS predicted_score,
  w.actual_score
FROM customers c CROSS JOIN spread LEFT JOIN week w ON w.customer_id = c.customer_id"""
