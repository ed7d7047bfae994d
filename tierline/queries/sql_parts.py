"""DuckDB SQL fragments shared across queries. All timestamps are UTC."""

ALLOWED_EVENT_TYPES = "('page_view', 'add_to_cart', 'purchase', 'search', 'login')"
ALLOWED_COUNTRIES = "('US', 'CA', 'IN', 'GB')"

MISSING_CORE_FIELD = (
    "(event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR event_ts IS NULL)"
)
INVALID_EVENT_TYPE = f"coalesce(event_type NOT IN {ALLOWED_EVENT_TYPES}, false)"
INVALID_COUNTRY = f"coalesce(country NOT IN {ALLOWED_COUNTRIES}, false)"
MISSING_DIMENSION = "(country IS NULL OR platform IS NULL)"
IS_VALID = f"NOT ({MISSING_CORE_FIELD} OR {INVALID_EVENT_TYPE} OR {INVALID_COUNTRY} OR {MISSING_DIMENSION})"

PURCHASE_COUNT = "count(*) FILTER (event_type = 'purchase')"
REVENUE = "sum(value) FILTER (event_type = 'purchase')"
USER_WINDOW_SPEC = "PARTITION BY user_id ORDER BY event_ts, event_id, dt"


def parse_iso_timestamp(expr: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return f"""CASE
        WHEN regexp_full_match(trim({expr}, ' '), '{date_pattern}({time_pattern})?')
        THEN try_cast(trim({expr}) AS TIMESTAMP)
        WHEN regexp_full_match(trim({expr}, ' '), '{date_pattern}{time_pattern}(Z|[+-]\\d\\d:\\d\\d)')
        THEN make_timestamp(epoch_us(try_cast(trim({expr}) AS TIMESTAMPTZ))) END"""


def with_parsed_timestamps(raw: str) -> str:
    """Build a subquery that parses raw event timestamps and adds `event_date`."""
    return f"""(
    SELECT *, event_ts::DATE AS event_date
    FROM (SELECT * REPLACE ({parse_iso_timestamp("event_ts")} AS event_ts, {parse_iso_timestamp("ingest_ts")} AS ingest_ts)
          FROM {raw}))"""


def standardise_events(bronze: str) -> str:
    return f"""(
    SELECT * REPLACE (
        lower(event_type) AS event_type, upper(country) AS country, lower(platform) AS platform,
        CASE WHEN lower(event_type) = 'purchase' THEN value END AS value)
    FROM {bronze})"""


def select_stored_events(table: str) -> str:
    return f"""(
    SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts,
                      make_timestamp(epoch_us(ingest_ts)) AS ingest_ts)
    FROM {table})"""


def with_gate_flags(events: str, batch_window: str = "PARTITION BY dt") -> str:
    """Build a subquery that flags standardised events with the layers their batch qualifies for."""
    return f"""(
    SELECT *,
        NOT bool_or({MISSING_CORE_FIELD}) OVER b AND count(DISTINCT event_id) OVER b = count(*) OVER b
            AS in_bronze,
        in_bronze AND NOT bool_or({INVALID_EVENT_TYPE} OR {INVALID_COUNTRY}) OVER b AS in_silver,
        in_silver AND NOT bool_or({MISSING_DIMENSION}) OVER b AS in_gold
    FROM {events} WINDOW b AS ({batch_window}))"""


def filter_passing_bronze(bronze: str, batch_window: str = "PARTITION BY dt") -> str:
    return f"""(
    SELECT * FROM {bronze} WINDOW b AS ({batch_window})
    QUALIFY NOT bool_or({MISSING_CORE_FIELD}) OVER b AND count(DISTINCT event_id) OVER b = count(*) OVER b)"""


def gold(silver: str, predicate: str = "true") -> str:
    return f"""(
    SELECT event_ts::DATE AS event_date, country, platform, count(*) AS events,
           count(user_id) AS rows_with_user_id,
           sum((event_type = 'purchase')::INT)::BIGINT AS purchases, sum(value) AS revenue
    FROM {silver} WHERE {predicate} GROUP BY ALL)"""


def sessions(events: str) -> str:
    """Build a subquery that assigns `session_no` per user with a 30-minute inactivity timeout."""
    return f"""(
    SELECT *, (1 + count(*) FILTER (pause > 1800e6) OVER ({USER_WINDOW_SPEC}))::INT AS session_no
    FROM (SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER ({USER_WINDOW_SPEC}) AS pause
          FROM {events}))"""


def select_first_half_dates(table: str) -> str:
    """Build a subquery that selects the earlier half of a table's batch dates."""
    return f"""(
    SELECT dt FROM (SELECT DISTINCT dt FROM {table})
    QUALIFY row_number() OVER (ORDER BY dt) <= count(*) OVER () // 2)"""


def extract_json_fields(document: str, *fields: str) -> str:
    return ", ".join(
        f"json_extract_string({document}, '$.{field}') AS {field}" for field in fields
    )


def extract_json_number(document: str, field: str) -> str:
    expr = f"json_extract_string({document}, '$.{field}')"
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{number_pattern}') THEN {expr}::DOUBLE END AS {field}"


def extract_json_timestamp(document: str, field: str) -> str:
    expr = f"json_extract_string({document}, '$.{field}')"
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN make_timestamp((try_cast({expr} AS DECIMAL(30, 6)) * 1000000)::BIGINT)
        ELSE {parse_iso_timestamp(expr)} END AS {field}"""


def json_object_or_null(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


TYPED_RAW = with_parsed_timestamps("raw_events")
STANDARDISED_RAW = standardise_events(TYPED_RAW)
SILVER_HISTORY = select_stored_events("silver_history")
BRONZE_BACKLOG = select_stored_events("bronze_backlog")

LATEST_DELIVERIES = """(
    SELECT * FROM raw_events WHERE dt NOT IN (SELECT dt FROM redelivered_events)
    UNION ALL SELECT * FROM redelivered_events)"""

RAW_LINES = rf"""(
    SELECT line_id, dt, line, {json_object_or_null("line")} AS doc
    FROM raw_lines WHERE regexp_matches(line, '\S'))"""

TYPED_LINES = f"""(
    SELECT *, event_ts::DATE AS event_date FROM (
        SELECT dt, doc IS NULL AS corrupt, {extract_json_fields("doc", "event_id", "user_id", "event_type")},
               {extract_json_timestamp("doc", "event_ts")}, {extract_json_timestamp("doc", "ingest_ts")},
               {extract_json_fields("doc", "country", "platform")}, {extract_json_number("doc", "value")},
               {extract_json_fields("doc", "campaign")}
        FROM {RAW_LINES}))"""

# Defines the CTEs `runs` (each run's outcome) and `landed` (items from successful runs).
API_RUNS = f"""
WITH RECURSIVE attempts AS (
    SELECT *, status IN (429, 500, 502, 503, 504) AS transient,
           row_number() OVER (PARTITION BY base_url, dt, page_token ORDER BY response_id) AS attempt
    FROM api_responses QUALIFY attempt <= 6
), last_attempts AS (
    SELECT *, {json_object_or_null("body")} AS doc FROM attempts
    QUALIFY row_number() OVER (PARTITION BY base_url, dt, page_token
                               ORDER BY transient, if(transient, -attempt, attempt)) = 1
), pages AS (
    SELECT base_url, dt, page_token, attempt AS requests,
           attempt - (NOT transient)::INT AS transient_answers,
           coalesce(json_extract(doc, '$.items[*]'), []) AS items,
           nullif(json_extract_string(doc, '$.next_page_token'), '') AS next_token,
           CASE WHEN transient THEN if(attempt = 6, 'retries_exhausted', 'no_answer')
                WHEN status >= 400 THEN 'http_error'
                WHEN doc IS NULL OR coalesce(json_type(doc, '$.items'), 'ARRAY') <> 'ARRAY'
                  OR len(list_filter(json_type(doc, '$.items[*]'), lambda t: t <> 'OBJECT')) > 0
                THEN 'bad_body' END AS fault
    FROM last_attempts
), walk AS (
    SELECT DISTINCT base_url, dt, NULL::VARCHAR AS token, []::VARCHAR[] AS asked FROM api_responses
    UNION ALL
    SELECT w.base_url, w.dt, p.next_token, list_append(w.asked, p.next_token)
    FROM walk w JOIN pages p
      ON p.base_url = w.base_url AND p.dt = w.dt AND p.page_token IS NOT DISTINCT FROM w.token
    WHERE p.fault IS NULL AND p.next_token IS NOT NULL AND NOT list_contains(w.asked, p.next_token)
), steps AS (
    SELECT w.base_url, w.dt, len(w.asked) AS step, p.requests, p.transient_answers,
           CASE WHEN p.requests IS NULL THEN 'no_answer' ELSE p.fault END AS problem,
           p.items, p.next_token
    FROM walk w LEFT JOIN pages p
      ON p.base_url = w.base_url AND p.dt = w.dt AND p.page_token IS NOT DISTINCT FROM w.token
), runs AS (
    SELECT base_url, dt,
           arg_max(coalesce(problem, if(next_token IS NULL, 'ok', 'token_loop')), step) AS outcome,
           coalesce(sum(requests), 0)::BIGINT AS requests,
           coalesce(sum(transient_answers), 0)::BIGINT AS transient_answers,
           count(*) FILTER (problem IS NULL) AS pages,
           coalesce(sum(len(items)) FILTER (problem IS NULL), 0)::BIGINT AS items
    FROM steps GROUP BY ALL
), landed AS (
    SELECT base_url, dt, rtrim(base_url, '/') || '/events' AS _source,
           {extract_json_fields("item", "event_id", "user_id", "event_type", "event_ts", "ingest_ts")},
           {extract_json_fields("item", "country", "platform")}, {extract_json_number("item", "value")}
    FROM (SELECT base_url, dt, unnest(steps.items) AS item
          FROM steps JOIN runs USING (base_url, dt) WHERE outcome = 'ok')
)"""

PAGE_ITEMS = f"""(
    SELECT response_id, base_url, dt, (generate_subscripts(items, 1) - 1)::INT AS item_no,
           unnest(items) AS item
    FROM (SELECT *, json_extract({json_object_or_null("body")}, '$.items[*]') AS items
          FROM api_responses WHERE status = 200))"""
