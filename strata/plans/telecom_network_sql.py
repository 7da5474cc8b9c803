"""Reference SQL (DuckDB dialect) for the reports on network trouble.

Each statement takes the plainest way to its result: seconds are counted one by one, and
simultaneous calls by comparing every two calls of an hour.
"""

from strata.plans.telecom_sql import CDR_SILVER_CTES, CHURN_SNAPSHOT_BACKFILL_SQL, EVENT_SILVER_CTES, TOWER_DAILY_HEALTH_SQL

TOWER_INCIDENTS_SQL = f"""WITH {EVENT_SILVER_CTES},
gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY tower_id ORDER BY "timestamp") < INTERVAL 60 MINUTE AS goes_on
  FROM events_silver WHERE event_type <> 'reconnect_success'
),
numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY tower_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS incident FROM gaps
)
SELECT tower_id, min("timestamp") AS incident_start, max("timestamp" + to_seconds(duration_secs)) AS incident_end, count(*) AS events,
  count(DISTINCT customer_id) AS customers, sum(is_outage)::BIGINT AS outages, sum(is_critical)::BIGINT AS critical_events
FROM numbered GROUP BY tower_id, incident"""

CALL_LAST_NETWORK_EVENT_SQL = f"""WITH {CDR_SILVER_CTES},
{EVENT_SILVER_CTES},
once AS (
  SELECT * FROM events_silver QUALIFY row_number() OVER (PARTITION BY customer_id, "timestamp" ORDER BY event_id) = 1
)
SELECT c.cdr_id, c.customer_id, c.call_time, c.status, e.event_id, e.event_type, e.severity, e.tower_id, e."timestamp" AS event_time,
  date_diff('second', e."timestamp", c.call_time) AS seconds_since
FROM cdr_silver c ASOF LEFT JOIN once e ON c.customer_id = e.customer_id AND c.call_time >= e."timestamp" """

CUSTOMER_OUTAGE_TIME_SQL = f"""WITH {EVENT_SILVER_CTES},
seconds AS (
  SELECT customer_id, is_outage, unnest(range(epoch("timestamp")::BIGINT, epoch("timestamp")::BIGINT + duration_secs)) AS s
  FROM events_silver WHERE event_type <> 'reconnect_success'
)
SELECT customer_id, DATE '1970-01-01' + (s // 86400)::INT AS day, count(DISTINCT CASE WHEN is_outage = 1 THEN s END) AS outage_secs,
  count(DISTINCT s) AS trouble_secs
FROM seconds GROUP BY ALL"""

HOURLY_CALL_TRAFFIC_SQL = f"""WITH {CDR_SILVER_CTES},
spans AS (
  SELECT epoch(call_time)::BIGINT * 10 AS a, epoch(call_time)::BIGINT * 10 + (call_duration_mins * 600)::BIGINT AS b FROM cdr_silver WHERE call_duration_mins > 0
),
hours AS (
  SELECT h, greatest(a, h * 36000) AS a, least(b, (h + 1) * 36000) AS b FROM (SELECT a, b, unnest(range(a // 36000, (b - 1) // 36000 + 1)) AS h FROM spans)
),
peaks AS (
  SELECT h, max(n) AS peak FROM (SELECT x.h, x.a, count(DISTINCT (y.a, y.b, y.i)) AS n
    FROM hours x JOIN (SELECT *, row_number() OVER () AS i FROM hours) y ON x.h = y.h AND y.a <= x.a AND x.a < y.b GROUP BY ALL) GROUP BY h
),
sums AS (SELECT h, sum(b - a)::BIGINT AS tenths FROM hours GROUP BY h)
SELECT make_timestamp(h * 3600000000) AS hour, tenths / 10.0 AS call_seconds, tenths / 36000.0 AS erlangs, peak AS peak_calls,
  CASE WHEN row_number() OVER (PARTITION BY h // 24 ORDER BY tenths DESC, h) = 1 THEN 1 ELSE 0 END AS is_busy_hour
FROM sums JOIN peaks USING (h)"""

UNUSUAL_TOWER_DAYS_SQL = f"""WITH health AS ({TOWER_DAILY_HEALTH_SQL}),
typical AS (SELECT tower_id, dayofweek(event_date) AS d, median(events) AS m FROM health GROUP BY ALL),
spreads AS (SELECT h.tower_id, t.d, greatest(1.0, median(abs(events - m))) AS s FROM health h JOIN typical t ON h.tower_id = t.tower_id AND dayofweek(event_date) = t.d GROUP BY ALL)
SELECT event_date, h.tower_id, events, m AS typical_events, s::DOUBLE AS spread, (events - m) / s AS score, CASE WHEN (events - m) / s >= 3 THEN 1 ELSE 0 END AS is_unusual
FROM health h JOIN typical t ON h.tower_id = t.tower_id AND dayofweek(event_date) = t.d JOIN spreads p ON p.tower_id = h.tower_id AND p.d = t.d"""


OUTAGE_CALL_ALERTS_SQL = f"""WITH {CDR_SILVER_CTES},
{EVENT_SILVER_CTES},
calls AS (
  SELECT * FROM cdr_checked WHERE len(reasons) = 0 AND p_time::DATE BETWEEN strptime(source_file[5:12], '%Y%m%d')::DATE - 2 AND strptime(source_file[5:12], '%Y%m%d')::DATE
  QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY source_file) = 1
),
outages AS (
  SELECT * FROM ev_checked WHERE len(reasons) = 0 AND p_time::DATE BETWEEN strptime(source_file[8:15], '%Y%m%d')::DATE - 2 AND strptime(source_file[8:15], '%Y%m%d')::DATE
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_file) = 1
)
SELECT event_id, cdr_id, c.customer_id, tower_id, o.p_time AS outage_time, c.p_time AS call_time, status, date_diff('second', o.p_time, c.p_time) AS seconds_after
FROM calls c JOIN outages o ON c.customer_id = o.customer_id AND c.p_time BETWEEN o.p_time AND o.p_time + INTERVAL 60 MINUTE
WHERE event_type = 'tower_outage'"""


RISK_BAND_HISTORY_SQL = f"""WITH snapshots AS ({CHURN_SNAPSHOT_BACKFILL_SQL}),
runs AS (
  SELECT customer_id, snapshot_date AS d, churn_risk_label AS label, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
    - row_number() OVER (PARTITION BY customer_id, churn_risk_label ORDER BY snapshot_date) AS run FROM snapshots
),
periods AS (SELECT customer_id, label, min(d) AS a, count(*) AS n FROM runs GROUP BY customer_id, label, run)
SELECT customer_id, label AS churn_risk_label, a AS valid_from, lead(a) OVER w AS valid_to, CASE WHEN lead(a) OVER w IS NULL THEN 1 ELSE 0 END AS is_current,
  n AS snapshots
FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY a)"""
