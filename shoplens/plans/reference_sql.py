"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one independent statement over the landing tables,
registered as views named order_messages, click_messages and
error_messages.  The test suite runs them in DuckDB and compares with the
Spark jobs; they are a specification, not an execution path.
"""

from __future__ import annotations

# Accepted event-time text (same grammar as shoplens.functions.timeparse).
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?$"

_LANDING = {"orders": "order_messages", "clicks": "click_messages", "errors": "error_messages"}
_FIELDS = {
    "orders": [("order_id", "s"), ("user_id", "s"), ("product_id", "s"), ("quantity", "i"),
               ("price", "d"), ("order_time", "s"), ("status", "s")],
    "clicks": [("click_id", "s"), ("user_id", "s"), ("url", "s"), ("device_type", "s"),
               ("click_time", "s")],
    "errors": [("error_id", "s"), ("service_name", "s"), ("error_message", "s"),
               ("severity", "s"), ("error_time", "s")],
}


def _field(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    if kind == "s":
        expr = f"json_extract_string(j, {path})"
    elif kind == "i":
        expr = (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(j, {path}) AS INTEGER) END")
    else:
        expr = (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
                f"THEN TRY_CAST(json_extract(j, {path}) AS DOUBLE) END")
    return f"{expr} AS {name}"


def parse_time(col: str) -> str:
    """DuckDB expression reading ISO event-time text as a UTC timestamp, else NULL."""
    iso = f"'{_ISO}'"
    return (
        f"CASE WHEN regexp_matches({col}, {iso}) THEN timezone('UTC', TRY_CAST("
        f"regexp_extract({col}, {iso}, 1) || 'T' || "
        f"coalesce(nullif(regexp_extract({col}, {iso}, 2), ''), '00:00:00') || "
        f"replace(coalesce(nullif(regexp_extract({col}, {iso}, 3), ''), 'Z'), 'Z', '+00:00') "
        f"AS TIMESTAMPTZ)) END"
    )


def decoded_cte(topic: str) -> str:
    """CTEs rec, txt, obj and decoded: one row per record with its payload fields."""
    fields = ",\n       ".join(_field(n, k) for n, k in _FIELDS[topic])
    return f"""rec AS (SELECT DISTINCT msg_partition, msg_offset, msg_ts, value FROM {_LANDING[topic]}),
txt AS (SELECT msg_partition, msg_offset, msg_ts,
               CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v
        FROM rec),
obj AS (SELECT msg_partition, msg_offset, msg_ts, j, j IS NOT NULL AS is_obj FROM (
        SELECT msg_partition, msg_offset, msg_ts,
               CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j
        FROM txt)),
decoded AS (
SELECT msg_partition, msg_offset, msg_ts,
       {fields}
FROM obj)"""


def processed_cte(topic: str) -> str:
    """``decoded_cte`` plus a CTE named processed holding the typed detail rows."""
    if topic == "orders":
        sel = ("order_id, user_id, product_id, quantity, price, quantity * price AS order_total, "
               f"status, {parse_time('order_time')} AS order_ts")
    elif topic == "clicks":
        sel = f"click_id, user_id, url, device_type, {parse_time('click_time')} AS click_ts"
    else:
        sel = (f"error_id, service_name, error_message, severity, "
               f"{parse_time('error_time')} AS error_ts")
    return decoded_cte(topic) + f",\nprocessed AS (SELECT msg_partition, msg_offset, msg_ts, {sel} FROM decoded)"


def _cols(topic: str) -> str:
    return {
        "orders": "order_id, user_id, product_id, quantity, price, order_total, status, order_ts",
        "clicks": "click_id, user_id, url, device_type, click_ts",
        "errors": "error_id, service_name, error_message, severity, error_ts",
    }[topic]


def _decode_sql(topic: str) -> str:
    names = ", ".join(n for n, _ in _FIELDS[topic])
    return f"WITH {decoded_cte(topic)}\nSELECT msg_partition, msg_offset, {names} FROM decoded"


def _processed_sql(topic: str) -> str:
    return f"WITH {processed_cte(topic)}\nSELECT {_cols(topic)} FROM processed"


DECODE_ORDER_MESSAGES_SQL = _decode_sql("orders")
DECODE_CLICK_MESSAGES_SQL = _decode_sql("clicks")
DECODE_ERROR_MESSAGES_SQL = _decode_sql("errors")
ORDERS_PROCESSED_SQL = _processed_sql("orders")
CLICKS_PROCESSED_SQL = _processed_sql("clicks")
ERRORS_PROCESSED_SQL = _processed_sql("errors")


def _windows(ts: str, size_s: int, slide_s: int, extra: str, source: str = "processed") -> str:
    """Rows of ``source`` expanded to every sliding window holding them."""
    n = size_s // slide_s
    return f"""expanded AS (
SELECT make_timestamp((epoch_us({ts}) // {slide_s * 1_000_000} - i) * {slide_s * 1_000_000}) AS window_start,
       make_timestamp((epoch_us({ts}) // {slide_s * 1_000_000} - i) * {slide_s * 1_000_000} + {size_s * 1_000_000}) AS window_end,
       {extra}
FROM {source}, range({n}) AS r(i)
WHERE {ts} IS NOT NULL)"""


def _closed(ts: str, delay_s: int) -> str:
    return (f"(SELECT date_trunc('millisecond', max({ts})) - INTERVAL {delay_s} SECOND "
            f"FROM processed WHERE {ts} IS NOT NULL)")


def _order_metrics(closed: bool) -> str:
    cut = f"HAVING window_end <= {_closed('order_ts', 120)}" if closed else ""
    return f"""WITH {processed_cte('orders')},
{_windows('order_ts', 60, 30, 'order_id, order_total')}
SELECT window_start, window_end, count(order_id) AS orders_count, sum(order_total) AS total_revenue
FROM expanded GROUP BY window_start, window_end {cut}"""


def _error_metrics(closed: bool) -> str:
    cut = f"HAVING window_end <= {_closed('error_ts', 120)}" if closed else ""
    return f"""WITH {processed_cte('errors')},
{_windows('error_ts', 60, 30, 'error_id, service_name, severity')}
SELECT window_start, window_end, service_name, severity, count(error_id) AS error_count
FROM expanded GROUP BY window_start, window_end, service_name, severity {cut}"""


def _active_users(closed: bool, name: str = "active_users") -> str:
    cut = f"HAVING window_end <= {_closed('click_ts', 360)}" if closed else ""
    return f"""WITH {processed_cte('clicks')},
{_windows('click_ts', 300, 60, 'user_id')}
SELECT window_start, window_end, count(DISTINCT user_id) AS {name}
FROM expanded GROUP BY window_start, window_end {cut}"""


ORDER_METRICS_SQL = _order_metrics(False)
ERROR_METRICS_SQL = _error_metrics(False)
ACTIVE_USERS_EXACT_SQL = _active_users(False)
FINAL_ORDER_METRICS_SQL = _order_metrics(True)
FINAL_ERROR_METRICS_SQL = _error_metrics(True)
FINAL_ACTIVE_USERS_EXACT_SQL = _active_users(True)

FATAL_ALERTS_SQL = f"""WITH {processed_cte('errors')}
SELECT 'FATAL_ERROR' AS alert_type,
       'Fatal error in service: ' || service_name || ' - ' || error_message AS description,
       error_ts AS alert_timestamp, 1.0::DOUBLE AS metric_value
FROM processed WHERE severity = 'FATAL'"""


def _report(topic: str, id_col: str, time_col: str) -> str:
    name = {"orders": "orders", "clicks": "clicks", "errors": "errors"}[topic]
    return f"""(WITH landed AS (SELECT count(*) AS n FROM {_LANDING[topic]}),
{processed_cte(topic)}
SELECT '{name}' AS topic, (SELECT n FROM landed) AS landed_rows, count(*) AS records,
       count(*) FILTER (WHERE NOT is_obj) AS not_object,
       count(*) FILTER (WHERE is_obj AND {id_col} IS NULL) AS null_id,
       count(*) FILTER (WHERE is_obj AND {time_col} IS NULL) AS null_time
FROM processed JOIN obj USING (msg_partition, msg_offset, msg_ts))"""


MALFORMED_MESSAGE_REPORT_SQL = " UNION ALL ".join([
    _report("orders", "order_id", "order_ts"),
    _report("clicks", "click_id", "click_ts"),
    _report("errors", "error_id", "error_ts"),
])

AS_OF = "TIMESTAMP '2026-03-14 14:00:00'"


def _kpi(metric_sql: str, measure: str, name: str, default: str, whole_minutes: bool,
         cast: str) -> str:
    minute = " AND epoch_us(window_start) % 60000000 = 0" if whole_minutes else ""
    return f"""WITH m AS ({metric_sql})
SELECT CAST(coalesce(sum({measure}), {default}) AS {cast}) AS {name}
FROM m WHERE window_end > {AS_OF} - INTERVAL 5 MINUTE{minute}"""


KPI_ORDERS_SQL = _kpi(FINAL_ORDER_METRICS_SQL, "orders_count", "current_orders", "0", False, "BIGINT")
KPI_REVENUE_SQL = _kpi(FINAL_ORDER_METRICS_SQL, "total_revenue", "current_revenue", "0.0", False, "DOUBLE")
KPI_ERRORS_SQL = _kpi(FINAL_ERROR_METRICS_SQL, "error_count", "current_errors", "0", False, "BIGINT")
KPI_ORDERS_NO_OVERLAP_SQL = _kpi(FINAL_ORDER_METRICS_SQL, "orders_count", "current_orders", "0", True, "BIGINT")
KPI_REVENUE_NO_OVERLAP_SQL = _kpi(FINAL_ORDER_METRICS_SQL, "total_revenue", "current_revenue", "0.0", True, "DOUBLE")


def _freshness(metric_sql: str) -> str:
    return f"""WITH m AS ({metric_sql})
SELECT max(window_end) AS latest_ts,
       coalesce(strftime(max(window_end), '%Y-%m-%d %H:%M:%S'), 'N/A') AS latest_text FROM m"""


ORDER_FRESHNESS_SQL = _freshness(FINAL_ORDER_METRICS_SQL)
ERROR_FRESHNESS_SQL = _freshness(FINAL_ERROR_METRICS_SQL)

KPI_ACTIVE_USERS_EXACT_SQL = f"""WITH m AS ({FINAL_ACTIVE_USERS_EXACT_SQL})
SELECT CAST(coalesce(max_by(active_users, window_end), 0) AS BIGINT) AS active_users FROM m"""

ORDER_TREND_SQL = f"""WITH m AS ({FINAL_ORDER_METRICS_SQL})
SELECT window_start, window_end, orders_count, total_revenue FROM m
WHERE window_start >= {AS_OF} - INTERVAL 30 MINUTE
  AND orders_count IS NOT NULL AND total_revenue IS NOT NULL
ORDER BY window_start"""

RECENT_ALERTS_SQL = f"""WITH a AS ({FATAL_ALERTS_SQL})
SELECT alert_type, description, strftime(alert_timestamp, '%H:%M:%S') AS alert_time FROM a
WHERE alert_timestamp >= {AS_OF} - INTERVAL 10 MINUTE
ORDER BY alert_timestamp DESC, description ASC NULLS LAST LIMIT 5"""

LATEST_ERRORS_SQL = f"""WITH {processed_cte('errors')}
SELECT service_name, severity, error_message, strftime(error_ts, '%Y-%m-%d %H:%M:%S') AS error_time
FROM processed
ORDER BY error_ts DESC NULLS LAST, error_id ASC NULLS LAST, service_name ASC NULLS LAST,
         severity ASC NULLS LAST, error_message ASC NULLS LAST
LIMIT 10"""

KPI_HISTORY_SQL = f"""WITH om AS ({FINAL_ORDER_METRICS_SQL}),
em AS ({FINAL_ERROR_METRICS_SQL}),
grid AS (SELECT TIMESTAMP '2026-03-14 08:00:00' + INTERVAL (i) MINUTE AS as_of FROM range(361) AS r(i))
SELECT as_of, as_of - INTERVAL 5 MINUTE AS cutoff,
       CAST(coalesce((SELECT sum(orders_count) FROM om WHERE window_end > as_of - INTERVAL 5 MINUTE), 0) AS BIGINT) AS current_orders,
       CAST(coalesce((SELECT sum(total_revenue) FROM om WHERE window_end > as_of - INTERVAL 5 MINUTE), 0.0) AS DOUBLE) AS current_revenue,
       CAST(coalesce((SELECT sum(error_count) FROM em WHERE window_end > as_of - INTERVAL 5 MINUTE), 0) AS BIGINT) AS current_errors
FROM grid ORDER BY as_of"""


# Broker-time replay: one batch per broker minute; the watermark in force is the
# greatest event time of earlier batches, cut to milliseconds, minus the delay.
_REPLAY = {"orders": ("order_ts", 60, 30, 120), "clicks": ("click_ts", 300, 60, 360),
           "errors": ("error_ts", 60, 30, 120)}


def _replay_cte(topic: str) -> str:
    ts, size, slide, delay = _REPLAY[topic]
    return f"""{processed_cte(topic)},
r AS (SELECT *, date_trunc('minute', timezone('UTC', msg_ts)) AS batch_start FROM processed),
pb AS (SELECT batch_start, max({ts}) AS bmax, count(*) AS input_rows FROM r GROUP BY batch_start),
wm AS (SELECT batch_start, input_rows,
              date_trunc('millisecond', max(bmax) OVER (ORDER BY batch_start
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - INTERVAL {delay} SECOND AS watermark
       FROM pb),
rw AS (SELECT r.*, wm.watermark FROM r JOIN wm USING (batch_start)),
fin AS (SELECT date_trunc('millisecond', max({ts})) - INTERVAL {delay} SECOND AS w
        FROM processed WHERE {ts} IS NOT NULL)"""


def _replay_windows(topic: str, extra: str) -> str:
    ts, size, slide, _ = _REPLAY[topic]
    return _windows(ts, size, slide, extra + ", watermark", source="rw").replace(
        "       " + extra + ", watermark",
        "       " + extra + ", watermark IS NULL OR window_end > watermark AS counted", 1)


ORDER_METRICS_REPLAY_SQL = f"""WITH {_replay_cte('orders')},
{_replay_windows('orders', 'order_id, order_total')}
SELECT window_start, window_end,
       count(order_id) FILTER (WHERE counted) AS orders_count,
       sum(order_total) FILTER (WHERE counted) AS total_revenue
FROM expanded GROUP BY window_start, window_end
HAVING count(*) FILTER (WHERE counted) > 0 AND window_end <= (SELECT w FROM fin)"""

ERROR_METRICS_REPLAY_SQL = f"""WITH {_replay_cte('errors')},
{_replay_windows('errors', 'error_id, service_name, severity')}
SELECT window_start, window_end, service_name, severity,
       count(error_id) FILTER (WHERE counted) AS error_count
FROM expanded GROUP BY window_start, window_end, service_name, severity
HAVING count(*) FILTER (WHERE counted) > 0 AND window_end <= (SELECT w FROM fin)"""

ACTIVE_USERS_EXACT_REPLAY_SQL = f"""WITH {_replay_cte('clicks')},
{_replay_windows('clicks', 'user_id')}
SELECT window_start, window_end, count(DISTINCT user_id) FILTER (WHERE counted) AS active_users
FROM expanded GROUP BY window_start, window_end
HAVING count(*) FILTER (WHERE counted) > 0 AND window_end <= (SELECT w FROM fin)"""


def _late_sql(topic: str) -> str:
    ts = _REPLAY[topic][0]
    return f"""WITH {_replay_cte(topic)},
{_replay_windows(topic, 'msg_partition, msg_offset, ' + ts + ', watermark AS wmark')}
SELECT msg_partition, msg_offset, {ts}, wmark AS watermark, wmark - {ts} AS lag,
       CAST(count(*) FILTER (WHERE NOT counted) AS INTEGER) AS windows_dropped
FROM expanded GROUP BY msg_partition, msg_offset, {ts}, wmark
HAVING count(*) FILTER (WHERE NOT counted) >= 1"""


LATE_ORDER_RECORDS_SQL = _late_sql("orders")
LATE_CLICK_RECORDS_SQL = _late_sql("clicks")
LATE_ERROR_RECORDS_SQL = _late_sql("errors")


def _progress_sql(topic: str) -> str:
    ts, size, slide, _ = _REPLAY[topic]
    n = size // slide
    return f"""(WITH {_replay_cte(topic)},
{_replay_windows(topic, 'msg_partition, msg_offset, batch_start')},
late AS (SELECT batch_start, count(*) AS late_rows FROM (
           SELECT batch_start, msg_partition, msg_offset FROM expanded
           GROUP BY batch_start, msg_partition, msg_offset
           HAVING count(*) FILTER (WHERE NOT counted) = {n}) GROUP BY batch_start)
SELECT '{topic}' AS topic, wm.batch_start, wm.input_rows, wm.watermark,
       coalesce(late.late_rows, 0) AS late_rows
FROM wm LEFT JOIN late USING (batch_start))"""


REPLAY_PROGRESS_SQL = " UNION ALL ".join(_progress_sql(t) for t in ("orders", "clicks", "errors"))

LATEST_ORDERS_SQL = f"""WITH {processed_cte('orders')}
SELECT order_id, user_id, '$' || format('{{:,.2f}}', order_total) AS order_total, status,
       strftime(order_ts, '%Y-%m-%d %H:%M:%S') AS order_time
FROM processed
ORDER BY order_ts DESC NULLS LAST, order_id ASC NULLS LAST, user_id ASC NULLS LAST,
         processed.order_total ASC NULLS LAST, status ASC NULLS LAST
LIMIT 10"""

KPI_OVERVIEW_NO_OVERLAP_SQL = f"""WITH om AS ({FINAL_ORDER_METRICS_SQL}),
em AS ({FINAL_ERROR_METRICS_SQL}),
au AS ({FINAL_ACTIVE_USERS_EXACT_SQL}),
minute AS (SELECT 1)
SELECT {AS_OF} AS as_of, {AS_OF} - INTERVAL 5 MINUTE AS cutoff,
  CAST(coalesce((SELECT sum(orders_count) FROM om WHERE window_end > {AS_OF} - INTERVAL 5 MINUTE
       AND epoch_us(window_start) % 60000000 = 0), 0) AS BIGINT) AS current_orders,
  CAST(coalesce((SELECT sum(total_revenue) FROM om WHERE window_end > {AS_OF} - INTERVAL 5 MINUTE
       AND epoch_us(window_start) % 60000000 = 0), 0.0) AS DOUBLE) AS current_revenue,
  CAST(coalesce((SELECT sum(error_count) FROM em WHERE window_end > {AS_OF} - INTERVAL 5 MINUTE
       AND epoch_us(window_start) % 60000000 = 0), 0) AS BIGINT) AS current_errors,
  CAST(coalesce((SELECT max_by(active_users, window_end) FROM au), 0) AS BIGINT) AS active_users,
  (SELECT max(window_end) FROM om) AS order_latest_ts,
  (SELECT max(window_end) FROM em) AS error_latest_ts"""

STORED_TABLE_SIZES_SQL = f"""WITH op AS ({ORDERS_PROCESSED_SQL}), cp AS ({CLICKS_PROCESSED_SQL}),
ep AS ({ERRORS_PROCESSED_SQL}), om AS ({FINAL_ORDER_METRICS_SQL}),
au AS ({FINAL_ACTIVE_USERS_EXACT_SQL}), em AS ({FINAL_ERROR_METRICS_SQL}), al AS ({FATAL_ALERTS_SQL})
SELECT 'orders_processed' AS table_name, (SELECT count(*) FROM op) AS row_count
UNION ALL SELECT 'clicks_processed', (SELECT count(*) FROM cp)
UNION ALL SELECT 'errors_processed', (SELECT count(*) FROM ep)
UNION ALL SELECT 'orders_revenue_per_minute', (SELECT count(*) FROM om)
UNION ALL SELECT 'active_users_per_window', (SELECT count(*) FROM au)
UNION ALL SELECT 'errors_per_minute', (SELECT count(*) FROM em)
UNION ALL SELECT 'alerts', (SELECT count(*) FROM al)"""

ERROR_RATE_SQL = f"""WITH o AS ({ORDERS_PROCESSED_SQL}), c AS ({CLICKS_PROCESSED_SQL}),
e AS ({ERRORS_PROCESSED_SQL}),
processed AS (SELECT order_ts AS ts, 'o' AS kind, NULL AS severity FROM o
              UNION ALL SELECT click_ts, 'c', NULL FROM c
              UNION ALL SELECT error_ts, 'e', severity FROM e),
{_windows('ts', 60, 30, 'kind, severity')}
SELECT window_start, window_end,
       count(*) FILTER (WHERE kind = 'o') AS orders,
       count(*) FILTER (WHERE kind = 'c') AS clicks,
       count(*) FILTER (WHERE kind = 'e') AS errors,
       count(*) FILTER (WHERE kind = 'e' AND severity = 'FATAL') AS fatal_errors,
       CASE WHEN count(*) FILTER (WHERE kind IN ('o', 'c')) > 0
            THEN count(*) FILTER (WHERE kind = 'e') / count(*) FILTER (WHERE kind IN ('o', 'c')) END
         AS error_rate
FROM expanded GROUP BY window_start, window_end"""

STREAM_ERROR_RATE_SQL = f"""WITH r AS ({ERROR_RATE_SQL}),
o AS ({ORDERS_PROCESSED_SQL}), c AS ({CLICKS_PROCESSED_SQL}), e AS ({ERRORS_PROCESSED_SQL}),
newest AS (SELECT date_trunc('millisecond', max(m)) - INTERVAL 120 SECOND AS w FROM (
           SELECT max(order_ts) AS m FROM o UNION ALL SELECT max(click_ts) FROM c
           UNION ALL SELECT max(error_ts) FROM e))
SELECT r.* FROM r WHERE window_end <= (SELECT w FROM newest)"""
