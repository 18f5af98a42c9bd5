"""SQL fragments shared by the plans' reference queries."""


def bucket(time_expr: str = "event_time", minutes: int = 5) -> str:
    """Return SQL for the start of the window containing a timestamp."""
    return f"time_bucket(INTERVAL {minutes} MINUTE, {time_expr})"


def day(time_expr: str = "event_time") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(({time_expr}) AT TIME ZONE 'UTC' AS DATE)"


def watermark(max_time_expr: str = "max(event_time)", delay_minutes: int = 1) -> str:
    """Return SQL for the watermark derived from the maximum event time."""
    return f"(date_trunc('millisecond', {max_time_expr}) - INTERVAL {delay_minutes} MINUTE)"


def replay_ctes(
    source: str = "shop_events", delay_minutes: int = 1, trail: int = 1
) -> str:
    """Build replay CTEs: per-delivery watermarks (``marks``) and event rows (``delivered``).

    Each row's ``watermark`` is the value reached ``trail`` deliveries before its own.
    """

    def watermark_at_lag(lag: int) -> str:
        frame = f"ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND {lag} PRECEDING"
        watermark_expr = watermark(
            f"max(max(event_time)) OVER ({frame})", delay_minutes
        )
        return f"greatest({watermark_expr}, to_timestamp(0))"

    return f"""
dated AS (SELECT *, {day("landed_at")} AS delivery_date FROM {source}),
marks AS (
  SELECT delivery_date, {watermark_at_lag(trail)} AS watermark, {watermark_at_lag(0)} AS watermark_after
  FROM dated GROUP BY delivery_date),
delivered AS (SELECT dated.*, watermark FROM dated JOIN marks USING (delivery_date))"""


def tumbling_window_sql(source: str) -> str:
    """Build a subquery assigning each timestamped row to its 5-minute tumbling window."""
    return f"""(
  SELECT *, {bucket()} AS window_start, window_start + INTERVAL 5 MINUTE AS window_end
  FROM {source} WHERE event_time IS NOT NULL)"""


def sliding_window_sql(source: str) -> str:
    """Build a subquery exploding each timestamped row into its five sliding windows."""
    return f"""(
  SELECT * EXCLUDE (back), {bucket(minutes=1)} - to_minutes(back) AS window_start,
         window_start + INTERVAL 5 MINUTE AS window_end
  FROM (SELECT *, unnest(range(5)) AS back FROM {source}) WHERE event_time IS NOT NULL)"""


SEGMENT = """CASE WHEN bool_or(event_type = 'purchase') THEN 'Buyer'
     WHEN bool_or(event_type = 'cart') THEN 'Cart abandoner'
     WHEN bool_or(event_type = 'view') THEN 'Lurker' ELSE 'Unknown' END"""

EVENT_TYPES = "coalesce(string_agg(DISTINCT event_type, ',' ORDER BY event_type), '')"

VALID_PRICE = "CASE WHEN isfinite(price) AND price > 0 THEN price END"

KNOWN_EVENTS = (
    "(SELECT * FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"
)

PRODUCT_EVENTS = f"(SELECT * FROM {KNOWN_EVENTS} WHERE product_id IS NOT NULL)"

ISO_TIME = (
    r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'"
)

# Raw lines with their JSON object (``doc``) and ``event_time``, each null if parsing fails.
PARSED_LINES = f"""(
  SELECT *, CASE WHEN regexp_full_match(written, {ISO_TIME}) THEN try_cast(
              written || if(regexp_matches(written, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
            END AS event_time
  FROM (SELECT *, doc ->> 'timestamp' AS written
        FROM (SELECT *, if(regexp_matches(raw_line, '^[ \\t]*[{{]'),
                           try_cast(raw_line AS JSON), NULL) AS doc
              FROM event_lines)))"""

JSON_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE')"

FILE_EVENTS = f"""(
  SELECT doc ->> 'user_id' AS user_id, doc ->> 'event_type' AS event_type, event_time,
         doc ->> 'product_id' AS product_id, doc ->> 'category' AS category,
         if(json_type(doc, 'price') IN {JSON_NUMBER}, try_cast(doc ->> 'price' AS DOUBLE), NULL)
           AS price,
         landed_at
  FROM {PARSED_LINES} WHERE NOT regexp_full_match(raw_line, '[ \\t]*'))"""
