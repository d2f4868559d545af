"""DuckDB SQL stating what the jobs return, for checking them.

Each constant is a query over the input tables registered as views under
their names (``shop_events``, ``lake_events``, ``stored_sessions``,
``job_runs``). Instants are TIMESTAMPTZ, wall-clock times TIMESTAMP. The
run's fixed current time is 2025-06-01 00:00:00 UTC, as in the jobs.
"""

# The run's fixed current time.
_AS_OF = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"
_AS_OF_WALL = "TIMESTAMP '2025-06-01 00:00:00'"

# Strict event time: exactly YYYY-MM-DD HH:MM:SS±HH:MM naming a real instant.
_STRICT_TIME = (
    r"CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') "
    r"THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S%z') END"
)

# Lenient event time: date, space or T, time, optional fraction, optional
# Z / " UTC" / offset (none means UTC).
_LENIENT_RE = r"'^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.(\d+))?(Z| UTC|[+-]\d{2}:\d{2})?$'"
_LENIENT_TIME = (
    f"CASE WHEN regexp_matches(event_time, {_LENIENT_RE}) THEN try_strptime("
    f"regexp_extract(event_time, {_LENIENT_RE}, 1) || ' ' || regexp_extract(event_time, {_LENIENT_RE}, 2) || '.' || "
    f"rpad(substr(regexp_extract(event_time, {_LENIENT_RE}, 4), 1, 6), 6, '0') || "
    f"CASE WHEN regexp_extract(event_time, {_LENIENT_RE}, 5) IN ('', 'Z', ' UTC') THEN '+00:00' "
    f"ELSE regexp_extract(event_time, {_LENIENT_RE}, 5) END, '%Y-%m-%d %H:%M:%S.%f%z') END"
)

# Price text: trimmed, a decimal or exponent number, NaN or Infinity.
_PRICE = (
    r"CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), "
    r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN') "
    r"THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END"
)

_KEEPS_PURCHASE_RULE = "NOT (coalesce(event_type = 'purchase', true) AND coalesce(price_value <= 0, true))"

_TYPED = f"""
typed AS (
    SELECT *, {_STRICT_TIME} AS event_ts, {_PRICE} AS price_value FROM shop_events
)"""

_CLEAN = f"""
WITH {_TYPED},
clean AS (
    SELECT event_ts AS event_time, event_type, product_id, category_id, category_code, brand,
           price_value AS price, user_id, user_session AS session_id, file_date
    FROM typed
    WHERE user_session IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
      AND event_ts <= {_AS_OF} AND {_KEEPS_PURCHASE_RULE}
)"""

RENAMED_SESSION_ROWS = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session AS session_id, file_date
FROM shop_events
"""

PRICE_VALUES = f"SELECT price, {_PRICE} AS price_value FROM shop_events"

STRICT_EVENT_TIMES = f"SELECT event_time, {_STRICT_TIME} AS event_ts FROM shop_events"

LENIENT_EVENT_DAYS = f"""
SELECT event_time, ts AS event_ts, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS date
FROM (SELECT event_time, {_LENIENT_TIME} AS ts FROM shop_events)
"""

TYPED_EVENT_ROWS = f"""
SELECT {_LENIENT_TIME} AS event_time, nullif(event_type, '') AS event_type, nullif(product_id, '') AS product_id,
       nullif(category_id, '') AS category_id, nullif(category_code, '') AS category_code, nullif(brand, '') AS brand,
       {_PRICE} AS price, nullif(user_id, '') AS user_id, nullif(user_session, '') AS user_session, file_date
FROM shop_events
"""

ROWS_WITH_REQUIRED_FIELDS = f"""
WITH {_TYPED}
SELECT event_ts AS event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session AS session_id, file_date
FROM typed
WHERE user_session IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
"""

ROWS_PASSING_PURCHASE_RULE = f"""
WITH {_TYPED}
SELECT event_time, event_type, product_id, category_id, category_code, brand, price_value AS price, user_id,
       user_session, file_date
FROM typed
WHERE {_KEEPS_PURCHASE_RULE}
"""

ROWS_NOT_IN_FUTURE = f"""
WITH {_TYPED}
SELECT event_ts AS event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, file_date
FROM typed
WHERE event_ts <= {_AS_OF}
"""

CLEAN_EVENT_ROWS = _CLEAN + "\nSELECT * FROM clean"

CLEAN_EVENTS_OF_DAY = (
    _CLEAN
    + """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, session_id
FROM clean WHERE file_date = '2025-04-07'
"""
)

REJECTED_EVENT_ROWS = f"""
WITH {_TYPED}
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       file_date, reason
FROM (
    SELECT *, CASE
        WHEN user_session IS NULL THEN 'missing_session'
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN event_ts IS NULL THEN 'bad_time'
        WHEN NOT ({_KEEPS_PURCHASE_RULE}) THEN 'bad_purchase'
        WHEN event_ts > {_AS_OF} THEN 'future'
    END AS reason
    FROM typed
)
WHERE reason IS NOT NULL
"""

# Clean rows, their session measures, session rows and conformed rows.
SESSION_ROLLUP_WITH = (
    _CLEAN
    + """,
measures AS (
    SELECT file_date, session_id, user_id,
           count(*) AS event_count,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
           coalesce(sum(CASE WHEN event_type = 'purchase' THEN coalesce(price, 0.0) ELSE 0.0 END), 0.0)
               AS total_revenue,
           min(event_time) AS session_start,
           max(event_time) AS session_end
    FROM clean
    GROUP BY file_date, session_id, user_id
),
sessions AS (
    SELECT session_id, user_id, CAST(NULL AS VARCHAR) AS device, event_count, purchase_count, total_revenue,
           session_start, session_end,
           round((floor(epoch(session_end)) - floor(epoch(session_start))) / 60.0, 2) AS session_duration_min,
           purchase_count > 0 AS converted,
           file_date AS etl_date,
           """
    + _AS_OF
    + """ AS loaded_at
    FROM measures
),
conformed AS (
    SELECT session_id, user_id, device,
           TRY_CAST(event_count AS INTEGER) AS event_count,
           TRY_CAST(purchase_count AS INTEGER) AS purchase_count,
           TRY_CAST(round(total_revenue, 2) AS DECIMAL(12, 2)) AS total_revenue,
           session_start AT TIME ZONE 'UTC' AS session_start,
           session_end AT TIME ZONE 'UTC' AS session_end,
           TRY_CAST(round(session_duration_min, 2) AS DECIMAL(8, 2)) AS session_duration_min,
           converted,
           CAST(etl_date AS DATE) AS etl_date,
           """
    + _AS_OF_WALL
    + """ AS loaded_at,
           total_revenue AS raw_revenue, session_duration_min AS raw_duration
    FROM sessions
)"""
)

SESSION_EVENT_COUNTS = SESSION_ROLLUP_WITH + "\nSELECT file_date, session_id, user_id, event_count FROM measures"
SESSION_PURCHASE_COUNTS = SESSION_ROLLUP_WITH + "\nSELECT file_date, session_id, user_id, purchase_count FROM measures"
SESSION_REVENUES = SESSION_ROLLUP_WITH + "\nSELECT file_date, session_id, user_id, total_revenue FROM measures"
SESSION_BOUNDS = SESSION_ROLLUP_WITH + "\nSELECT file_date, session_id, user_id, session_start, session_end FROM measures"
SESSION_ROWS = SESSION_ROLLUP_WITH + "\nSELECT * FROM sessions"
SESSION_ROWS_OF_DAY = SESSION_ROLLUP_WITH + "\nSELECT * FROM sessions WHERE etl_date = '2025-04-07'"
CONFORMED_SESSION_ROWS = (
    SESSION_ROLLUP_WITH
    + """
SELECT session_id, user_id, device, event_count, purchase_count, total_revenue, session_start, session_end,
       session_duration_min, converted, etl_date, loaded_at
FROM conformed
"""
)

COLUMN_RULE_VIOLATIONS = (
    SESSION_ROLLUP_WITH
    + """
SELECT etl_date, rule, violations FROM (
    SELECT etl_date, 'session_id_null' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS violations
    FROM conformed GROUP BY etl_date
    UNION ALL SELECT etl_date, 'user_id_null', count(*) FILTER (WHERE user_id IS NULL) FROM conformed GROUP BY 1
    UNION ALL SELECT etl_date, 'etl_date_null', count(*) FILTER (WHERE etl_date IS NULL) FROM conformed GROUP BY 1
    UNION ALL SELECT etl_date, 'loaded_at_null', count(*) FILTER (WHERE loaded_at IS NULL) FROM conformed GROUP BY 1
    UNION ALL SELECT etl_date, 'event_count_overflow', count(*) FILTER (WHERE event_count IS NULL) FROM conformed
        GROUP BY 1
    UNION ALL SELECT etl_date, 'purchase_count_overflow', count(*) FILTER (WHERE purchase_count IS NULL)
        FROM conformed GROUP BY 1
    UNION ALL SELECT etl_date, 'total_revenue_overflow',
        count(*) FILTER (WHERE total_revenue IS NULL AND raw_revenue IS NOT NULL) FROM conformed GROUP BY 1
    UNION ALL SELECT etl_date, 'session_duration_min_overflow',
        count(*) FILTER (WHERE session_duration_min IS NULL AND raw_duration IS NOT NULL) FROM conformed GROUP BY 1
)
WHERE violations > 0
"""
)

KEY_VIOLATIONS = (
    SESSION_ROLLUP_WITH
    + """,
batch AS (SELECT session_id, etl_date, count(*) AS batch_rows FROM conformed GROUP BY session_id, etl_date),
stored AS (SELECT DISTINCT session_id, etl_date FROM stored_sessions)
SELECT b.session_id, b.etl_date, b.batch_rows, s.session_id IS NOT NULL AS stored
FROM batch b LEFT JOIN stored s ON b.session_id = s.session_id AND b.etl_date = s.etl_date
WHERE b.batch_rows > 1 OR s.session_id IS NOT NULL
"""
)

# Exact half-up rate: round(10000·k / n) = (20000·k + n) // (2·n).
_RATE = (
    "CAST(((20000 * count(*) FILTER (WHERE converted)) + count(*)) // (2 * NULLIF(count(*), 0)) / 100.0 "
    "AS DECIMAL(5, 2))"
)


def summary_sql(rows: str) -> str:
    """The daily KPI query over a relation of warehouse-typed session rows."""
    return f"""
SELECT etl_date,
       CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(sum(event_count) AS BIGINT) AS total_events,
       CAST(sum(purchase_count) AS BIGINT) AS total_purchases,
       CAST(round(sum(total_revenue), 0) AS DECIMAL(22, 0)) AS total_revenue,
       {_RATE} AS conversion_rate_pct
FROM {rows}
GROUP BY etl_date
ORDER BY etl_date DESC
"""


SUMMARY_FROM_EVENTS = SESSION_ROLLUP_WITH + summary_sql("conformed")
DAILY_SUMMARY = summary_sql("stored_sessions")

DAILY_DISTINCT_COUNTS = """
SELECT etl_date, CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM stored_sessions GROUP BY etl_date
"""

DAILY_TOTALS = """
SELECT etl_date, CAST(sum(event_count) AS BIGINT) AS total_events,
       CAST(sum(purchase_count) AS BIGINT) AS total_purchases,
       CAST(round(sum(total_revenue), 0) AS DECIMAL(22, 0)) AS total_revenue
FROM stored_sessions GROUP BY etl_date
"""

DAILY_CONVERSION_RATES = f"SELECT etl_date, {_RATE} AS conversion_rate_pct FROM stored_sessions GROUP BY etl_date"

SERIES_SESSIONS = f"SELECT etl_date AS time, total_sessions FROM ({DAILY_SUMMARY}) ORDER BY time"
SERIES_CONVERSION_RATE = f"SELECT etl_date AS time, conversion_rate_pct FROM ({DAILY_SUMMARY}) ORDER BY time"
SERIES_REVENUE = f"SELECT etl_date AS time, total_revenue FROM ({DAILY_SUMMARY}) ORDER BY time"
SERIES_UNIQUE_USERS = f"SELECT etl_date AS time, unique_users FROM ({DAILY_SUMMARY}) ORDER BY time"

RECENT_DAYS_SUMMARY = f"""
SELECT etl_date, total_sessions, unique_users, total_purchases, total_revenue, conversion_rate_pct
FROM ({DAILY_SUMMARY}) ORDER BY etl_date DESC LIMIT 7
"""

SUMMARY_PREVIEW = f"SELECT * FROM ({DAILY_SUMMARY}) ORDER BY etl_date DESC LIMIT 10"

SESSIONS_FOR_DAY = """
SELECT * FROM stored_sessions WHERE etl_date = DATE '2025-04-07'
ORDER BY session_id COLLATE "C", user_id COLLATE "C" LIMIT 5
"""

WAREHOUSE_DAY = "SELECT * FROM stored_sessions WHERE etl_date = DATE '2025-04-07'"

DERIVED_SESSION_COLUMNS = """
SELECT session_id, etl_date,
       round((floor(epoch(session_end)) - floor(epoch(session_start))) / 60.0, 2) AS session_duration_min,
       purchase_count > 0 AS converted
FROM stored_sessions
"""

_VALID_DAY = r"(CASE WHEN regexp_full_match(logical_ds, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(logical_ds AS DATE) END)"

RUN_DATE_CHECKS = f"""
SELECT run_id, logical_ds, {_VALID_DAY} AS run_date,
       CASE WHEN {_VALID_DAY} IS NOT NULL THEN NULL WHEN logical_ds = '' THEN 'empty' ELSE 'not_a_date' END AS reason
FROM job_runs
"""

LOAD_RECONCILIATION = f"""
WITH sent AS (
    SELECT {_VALID_DAY} AS etl_date, arg_max(rows_sent, (start_ts, run_id)) AS rows_sent
    FROM job_runs
    WHERE {_VALID_DAY} IS NOT NULL AND state = 'success' AND rows_sent IS NOT NULL
    GROUP BY 1
),
stored AS (SELECT etl_date, count(*) AS rows_stored FROM stored_sessions GROUP BY etl_date)
SELECT coalesce(sent.etl_date, stored.etl_date) AS etl_date,
       CAST(coalesce(rows_sent, 0) AS BIGINT) AS rows_sent,
       CAST(coalesce(rows_stored, 0) AS BIGINT) AS rows_stored,
       coalesce(rows_sent, 0) = coalesce(rows_stored, 0) AS matched
FROM sent FULL OUTER JOIN stored ON sent.etl_date = stored.etl_date
"""

def moved_to(day: str, ts: str = "event_time") -> str:
    """An instant moved onto ``day`` (a DATE expression), keeping its UTC time of day."""
    wall = f"({ts} AT TIME ZONE 'UTC')"
    return f"((CAST({day} AS TIMESTAMP) + ({wall} - date_trunc('day', {wall}))) AT TIME ZONE 'UTC')"


LAKE_PROFILE = "SELECT date, CAST(count(*) AS BIGINT) AS rows FROM lake_events GROUP BY date"

LAKE_DATES = "SELECT DISTINCT date FROM lake_events WHERE date IS NOT NULL ORDER BY date"

LAKE_DAY = "SELECT * FROM lake_events WHERE date = '2025-03-17'"

REBASED_LAKE_DAY = """
SELECT {moved} AS event_time,
       event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       '2025-03-19' AS date
FROM lake_events WHERE date = '2025-03-17'
""".replace("{moved}", moved_to("DATE '2025-03-19'"))

_NEAREST = f"""
targets AS (SELECT DISTINCT {_VALID_DAY} AS target_date FROM job_runs WHERE {_VALID_DAY} IS NOT NULL),
days AS (SELECT DISTINCT CAST(date AS DATE) AS day FROM lake_events WHERE date IS NOT NULL),
ranked AS (
    SELECT target_date, day AS source_date,
           row_number() OVER (PARTITION BY target_date ORDER BY abs(datediff('day', target_date, day)), day) AS rn
    FROM targets CROSS JOIN days
),
nearest AS (
    SELECT target_date, source_date,
           CAST(abs(datediff('day', target_date, source_date)) AS INTEGER) AS distance_days,
           target_date = source_date AS exact
    FROM ranked WHERE rn = 1
)"""

NEAREST_LAKE_DAYS = f"WITH {_NEAREST} SELECT * FROM nearest"

SLICES_FOR_RUNS = f"""
WITH {_NEAREST}
SELECT n.target_date, n.source_date,
       {moved_to("n.target_date", "l.event_time")} AS event_time,
       l.event_type, l.product_id, l.category_id, l.category_code, l.brand, l.price, l.user_id, l.user_session
FROM lake_events l JOIN nearest n ON CAST(l.date AS DATE) = n.source_date
"""

DAY_SLICE = f"""
WITH {_NEAREST}
SELECT {moved_to("n.target_date", "l.event_time")} AS event_time,
       l.event_type, l.product_id, l.category_id, l.category_code, l.brand, l.price, l.user_id, l.user_session,
       n.source_date
FROM lake_events l JOIN nearest n ON CAST(l.date AS DATE) = n.source_date
WHERE n.target_date = DATE '2025-03-19'
"""

TYPED_LAKE_ROWS = f"""
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS date
FROM ({TYPED_EVENT_ROWS})
"""

BULK_INGEST_PROFILE = f"SELECT date, CAST(count(*) AS BIGINT) AS rows FROM ({TYPED_LAKE_ROWS}) GROUP BY date"

STAGE_ROW_COUNTS = (
    SESSION_ROLLUP_WITH
    + """,
raw AS (SELECT file_date, count(*) AS raw_rows FROM shop_events GROUP BY file_date),
kept AS (SELECT file_date, count(*) AS clean_rows FROM clean GROUP BY file_date),
grouped AS (SELECT file_date, count(*) AS session_rows FROM measures GROUP BY file_date)
SELECT raw.file_date, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(coalesce(clean_rows, 0) AS BIGINT) AS clean_rows,
       CAST(coalesce(session_rows, 0) AS BIGINT) AS session_rows
FROM raw LEFT JOIN kept USING (file_date) LEFT JOIN grouped USING (file_date)
"""
)

DROP_RATES = f"""
SELECT file_date, raw_rows, clean_rows,
       CASE WHEN raw_rows = 0 THEN 0.0 ELSE (raw_rows - clean_rows) / raw_rows END AS drop_rate,
       CASE WHEN raw_rows = 0 THEN 0.0 ELSE (raw_rows - clean_rows) / raw_rows END > 0.05 AS warn
FROM ({STAGE_ROW_COUNTS})
"""

LATE_ARRIVALS = f"""
SELECT file_date, days_late, CAST(count(*) AS BIGINT) AS rows
FROM (
    SELECT file_date,
           CAST(datediff('day', CAST(ts AT TIME ZONE 'UTC' AS DATE), CAST(file_date AS DATE)) AS INTEGER) AS days_late
    FROM (SELECT file_date, {_LENIENT_TIME} AS ts FROM shop_events)
)
WHERE days_late >= 1
GROUP BY file_date, days_late
"""

REPEATED_DELIVERIES = """
WITH counted AS (
    SELECT file_date, event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
           user_session, count(*) AS copies
    FROM shop_events
    GROUP BY ALL
),
resent AS (
    SELECT c.file_date, sum(c.copies) AS resent
    FROM counted c
    WHERE EXISTS (
        SELECT 1 FROM counted p
        WHERE CAST(CAST(p.file_date AS DATE) + INTERVAL 1 DAY AS DATE) = CAST(c.file_date AS DATE)
          AND p.event_time IS NOT DISTINCT FROM c.event_time AND p.event_type IS NOT DISTINCT FROM c.event_type
          AND p.product_id IS NOT DISTINCT FROM c.product_id AND p.category_id IS NOT DISTINCT FROM c.category_id
          AND p.category_code IS NOT DISTINCT FROM c.category_code AND p.brand IS NOT DISTINCT FROM c.brand
          AND p.price IS NOT DISTINCT FROM c.price AND p.user_id IS NOT DISTINCT FROM c.user_id
          AND p.user_session IS NOT DISTINCT FROM c.user_session
    )
    GROUP BY c.file_date
)
SELECT counted.file_date, CAST(sum(copies) AS BIGINT) AS raw_rows, CAST(sum(copies - 1) AS BIGINT) AS repeated_in_file,
       CAST(coalesce(max(resent.resent), 0) AS BIGINT) AS resent_from_previous_day
FROM counted LEFT JOIN resent USING (file_date)
GROUP BY counted.file_date
"""

# Every different line once, under the UTC day of its time.
_LINE = "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session"
_TYPED_LINES = f"""
typed AS (
    SELECT *, {_STRICT_TIME} AS event_ts, {_PRICE} AS price_value,
           strftime(({_STRICT_TIME}) AT TIME ZONE 'UTC', '%Y-%m-%d') AS file_date
    FROM (SELECT DISTINCT {_LINE} FROM shop_events)
)"""
_SUMMARY_OF_LINES = SESSION_ROLLUP_WITH.replace(_TYPED, _TYPED_LINES) + summary_sql("conformed")

KPI_RESTATEMENT = f"""
SELECT coalesce(r.etl_date, t.etl_date) AS day,
       CASE WHEN r.etl_date IS NULL THEN 0 ELSE r.total_sessions END AS reported_sessions,
       CASE WHEN t.etl_date IS NULL THEN 0 ELSE t.total_sessions END AS restated_sessions,
       CASE WHEN r.etl_date IS NULL THEN 0 ELSE r.total_events END AS reported_events,
       CASE WHEN t.etl_date IS NULL THEN 0 ELSE t.total_events END AS restated_events,
       CASE WHEN r.etl_date IS NULL THEN 0 ELSE r.total_purchases END AS reported_purchases,
       CASE WHEN t.etl_date IS NULL THEN 0 ELSE t.total_purchases END AS restated_purchases,
       CASE WHEN r.etl_date IS NULL THEN 0 ELSE r.total_revenue END AS reported_revenue,
       CASE WHEN t.etl_date IS NULL THEN 0 ELSE t.total_revenue END AS restated_revenue
FROM ({SUMMARY_FROM_EVENTS}) r FULL JOIN ({_SUMMARY_OF_LINES}) t ON r.etl_date = t.etl_date
"""

CATEGORY_FUNNEL = (
    _CLEAN
    + """,
viewed AS (
    SELECT session_id, user_id, category_id, min(event_time) AS at FROM clean
    WHERE event_type = 'view' GROUP BY ALL
),
carted AS (
    SELECT session_id, user_id, category_id, min(event_time) AS at
    FROM clean JOIN viewed USING (session_id, user_id, category_id)
    WHERE event_type = 'cart' AND event_time >= viewed.at GROUP BY ALL
),
bought AS (
    SELECT DISTINCT session_id, user_id, category_id
    FROM clean JOIN carted USING (session_id, user_id, category_id)
    WHERE event_type = 'purchase' AND event_time >= carted.at
),
codes AS (SELECT category_id, min(category_code) AS category_code FROM clean GROUP BY category_id)
SELECT category_id, category_code, count(*) AS viewed, count(c.at) AS carted, count(b.session_id) AS bought
FROM viewed
LEFT JOIN carted c USING (session_id, user_id, category_id)
LEFT JOIN bought b USING (session_id, user_id, category_id)
JOIN codes USING (category_id)
GROUP BY category_id, category_code
"""
)

BOUGHT_TOGETHER = (
    _CLEAN
    + """,
bought AS (SELECT DISTINCT user_id, product_id FROM clean WHERE event_type = 'purchase' AND product_id IS NOT NULL),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS users
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY users DESC, other_product_id) AS INTEGER) AS rank
FROM pairs
QUALIFY rank <= 10
"""
)

USER_RETENTION = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', etl_date) AS DATE) AS week FROM stored_sessions),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, count(*) AS users,
       count(*) / (SELECT count(*) FROM cohorts c WHERE c.cohort_week = cohorts.cohort_week) AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort_week, week
"""

# Every user's different lines in order; a row half an hour or more after the one before starts a session.
INACTIVITY_SESSIONS = f"""
WITH {_TYPED_LINES.strip()},
kept AS (
    SELECT * FROM typed
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND event_ts <= {_AS_OF} AND {_KEEPS_PURCHASE_RULE}
),
marked AS (
    SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) < INTERVAL 30 MINUTE
                   THEN 0 ELSE 1 END AS starts
    FROM kept
),
placed AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts, starts DESC ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       coalesce(sum(price_value) FILTER (WHERE event_type = 'purchase'), 0) AS total_revenue,
       count(DISTINCT user_session) AS source_sessions
FROM placed
GROUP BY user_id, visit
"""

# Whoever can be reached over shared session ids, step by step.
LINKED_USERS = (
    _CLEAN.replace("WITH", "WITH RECURSIVE", 1)
    + """,
members AS (SELECT DISTINCT user_id, session_id FROM clean),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM members a JOIN members b USING (session_id)),
reached AS (
    SELECT user_id, other FROM links
    UNION
    SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_users FROM reached GROUP BY user_id
"""
)

PRICE_HISTORY = f"""
WITH seen AS (
    SELECT CAST(product_id AS VARCHAR) AS product_id, event_time, price FROM lake_events
    UNION ALL
    SELECT product_id, event_time, price FROM ({TYPED_EVENT_ROWS})
),
days AS (
    SELECT product_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, price FROM seen
    WHERE event_time <= {_AS_OF} AND price > 0 AND isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY event_time DESC, price) = 1
),
changes AS (
    SELECT * FROM days QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY day) IS DISTINCT FROM price
)
SELECT product_id, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY product_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to, price
FROM changes
"""
