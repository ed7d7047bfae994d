"""Session and purchase reports built from the silver history."""

from pyspark.sql import DataFrame, SparkSession

from tierline.analytics import behaviour, commerce
from tierline.queries import sql_parts
from tierline.queries.inputs import silver_history
from tierline.queries.sql_parts import (
    SILVER_HISTORY,
    PURCHASE_COUNT,
    REVENUE,
    USER_WINDOW_SPEC,
)

TOTAL_SPEND = "round(coalesce(sum(value::DECIMAL(30, 6)), 0), 2)::DOUBLE"
NEXT_EVENT_IN_SESSION = (
    f"lead(event_ts) OVER ({USER_WINDOW_SPEC}) <= event_ts + INTERVAL 30 MINUTE"
)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's events into sessions using a 30-minute inactivity timeout."""
    return behaviour.sessions(silver_history(spark, data_dir))


SESSIONS_SQL = f"""
SELECT user_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
       first(page ORDER BY event_ts, event_id, dt) AS entry_page,
       last(page ORDER BY event_ts, event_id, dt) AS exit_page,
       count(*) AS events, {PURCHASE_COUNT} AS purchases, {REVENUE} AS revenue
FROM {sql_parts.sessions(SILVER_HISTORY)} GROUP BY user_id, session_no"""


def event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count three-step sequences of event types within sessions."""
    return behaviour.event_paths(silver_history(spark, data_dir))


EVENT_PATHS_SQL = f"""
SELECT step_1, step_2, step_3, count(*) AS occurrences, count(DISTINCT user_id) AS users,
       occurrences / sum(occurrences) OVER (PARTITION BY step_1, step_2) AS next_share
FROM (SELECT user_id, event_type AS step_1, lead(event_type) OVER w AS step_2, lead(event_type, 2) OVER w AS step_3
      FROM {sql_parts.sessions(SILVER_HISTORY)}
      WINDOW w AS (PARTITION BY user_id, session_no ORDER BY event_ts, event_id, dt))
WHERE step_2 IS NOT NULL GROUP BY step_1, step_2, step_3"""


def user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a user's peak event rate suggests bot activity."""
    return behaviour.detect_bursts(silver_history(spark, data_dir))


BURSTS_SQL = f"""
SELECT user_id, event_ts::DATE AS event_date, max(recent) AS peak_load,
       first(event_ts ORDER BY recent DESC, event_ts) AS peak_ts,
       count(*) FILTER (recent >= 30) AS burst_rows, count(*) AS day_rows
FROM (SELECT user_id, event_ts, count(*) OVER (
          PARTITION BY user_id ORDER BY epoch_us(event_ts) RANGE 59999999 PRECEDING) AS recent
      FROM {SILVER_HISTORY})
GROUP BY 1, 2 HAVING peak_load >= 30"""


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 search terms per country, ranked by distinct users."""
    return behaviour.top_search_terms(silver_history(spark, data_dir))


TOP_SEARCH_TERMS_SQL = r"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY users DESC, searches DESC, term))::INT AS place,
       term, users, searches
FROM (SELECT country, trim(regexp_replace(lower(search_text), '[ \t\n\r]+', ' ', 'g'), ' ') AS term,
             count(DISTINCT user_id) AS users, count(*) AS searches
      FROM silver_history WHERE event_type = 'search' GROUP BY ALL)
WHERE term <> '' QUALIFY place <= 20"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of users' page-to-page transitions."""
    return behaviour.page_importance(silver_history(spark, data_dir))


PAGE_IMPORTANCE_SQL = f"""
WITH RECURSIVE views AS (
    SELECT page, CASE WHEN {NEXT_EVENT_IN_SESSION} THEN nullif(lead(page) OVER ({USER_WINDOW_SPEC}), page) END AS target
    FROM {SILVER_HISTORY} WHERE page IS NOT NULL
), pages AS MATERIALIZED (SELECT page, count(target) AS moves_out FROM views GROUP BY page),
moves AS MATERIALIZED (SELECT page, target, count(*) AS n FROM views WHERE target IS NOT NULL GROUP BY ALL),
walk AS (
    SELECT 0 AS step, page, 1::DOUBLE AS mass FROM pages
    UNION ALL
    SELECT step + 1, target, sum(0.85 * mass * n / moves_out)
    FROM walk JOIN moves USING (page) JOIN pages USING (page) WHERE step < 200 GROUP BY ALL
)
SELECT page, (SELECT coalesce(sum(n), 0) FROM moves WHERE target = pages.page)::BIGINT AS moves_in, moves_out,
       visits / sum(visits) OVER () AS score
FROM pages JOIN (SELECT page, sum(mass) AS visits FROM walk GROUP BY page) USING (page)"""


def page_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit to each page leads to a purchase."""
    return behaviour.page_conversion(silver_history(spark, data_dir))


PAGE_CONVERSION_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT page, event_type, {NEXT_EVENT_IN_SESSION} AS goes_on, lead(page) OVER ({USER_WINDOW_SPEC}) AS next_page,
           lead(event_type) OVER ({USER_WINDOW_SPEC}) = 'purchase' AS next_buys
    FROM {SILVER_HISTORY} WHERE event_type = 'purchase' OR page IS NOT NULL QUALIFY event_type <> 'purchase'
), pages AS MATERIALIZED (
    SELECT page, count(*) AS visits, count(*) FILTER (goes_on AND next_buys) AS direct_buys FROM kept GROUP BY page
), moves AS MATERIALIZED (SELECT page, next_page, count(*) AS n FROM kept WHERE goes_on AND NOT next_buys GROUP BY ALL),
walk AS (
    SELECT page, direct_buys / visits AS chance FROM pages
    UNION ALL
    SELECT m.page, sum(chance * n / visits) AS further
    FROM walk w JOIN moves m ON m.next_page = w.page JOIN pages p ON p.page = m.page
    GROUP BY m.page HAVING further > 1e-14
)
SELECT page, visits, direct_buys, sum(chance) AS probability FROM pages JOIN walk USING (page) GROUP BY ALL"""


def purchase_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact purchase value percentiles per month and country."""
    return commerce.value_percentiles(silver_history(spark, data_dir))


VALUE_PERCENTILES_SQL = f"""
SELECT date_trunc('month', event_ts)::DATE AS month_start, country, count(*) AS purchases,
       count(*) FILTER (value < 0) AS refunds, min(value) AS min_value, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99, max(value) AS max_value,
       avg(value) AS mean_value
FROM {SILVER_HISTORY} WHERE event_type = 'purchase' AND isfinite(value) GROUP BY ALL"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per week and country, ranked by revenue."""
    return commerce.top_products(silver_history(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
SELECT week_start, country,
       (row_number() OVER (PARTITION BY week_start, country ORDER BY revenue DESC, product_id))::INT AS place,
       product_id, purchases, buyers, revenue
FROM (SELECT date_trunc('week', event_ts)::DATE AS week_start, country, product_id, count(*) AS purchases,
             count(DISTINCT user_id) AS buyers, {TOTAL_SPEND} AS revenue
      FROM {SILVER_HISTORY} WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from page view to cart to purchase, with a 24-hour conversion window."""
    return commerce.purchase_funnel(silver_history(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH events AS (SELECT user_id, event_type, event_ts FROM {SILVER_HISTORY}),
starts AS (
    SELECT user_id, event_ts::DATE AS event_date, min(event_ts) AS started
    FROM events WHERE event_type = 'page_view' GROUP BY ALL
), carts AS (
    SELECT *, (SELECT min(event_ts) FROM events e WHERE e.user_id = s.user_id AND event_type = 'add_to_cart'
               AND event_ts > started AND event_ts <= started + INTERVAL 24 HOUR) AS cart_ts
    FROM starts s
), funnels AS (
    SELECT *, (SELECT min(event_ts) FROM events e WHERE e.user_id = c.user_id AND event_type = 'purchase'
               AND event_ts > cart_ts AND event_ts <= started + INTERVAL 24 HOUR) AS purchase_ts
    FROM carts c
)
SELECT event_date, count(*) AS viewers, count(cart_ts) AS carted, count(purchase_ts) AS purchased,
       purchased / viewers AS conversion, median((epoch_us(purchase_ts) - epoch_us(started)) / 1e6) AS median_seconds
FROM funnels GROUP BY event_date"""


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each product was added to a cart and not purchased within 24 hours."""
    return commerce.cart_abandonment(silver_history(spark, data_dir))


CART_ABANDONMENT_SQL = f"""
SELECT product_id, count(*) AS carts, count(*) FILTER (NOT bought) AS abandoned,
       abandoned / carts AS abandon_rate, count(DISTINCT user_id) FILTER (NOT bought) AS abandoning_users
FROM (SELECT *, EXISTS (
          SELECT 1 FROM {SILVER_HISTORY} p
          WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
            AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 24 HOUR) AS bought
      FROM {SILVER_HISTORY} c WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL)
GROUP BY product_id"""


def search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's latest search within a seven-day lookback window."""
    return commerce.search_attribution(silver_history(spark, data_dir))


SEARCH_ATTRIBUTION_SQL = f"""
SELECT p.event_id, p.dt, p.user_id, p.event_ts, p.value, s.event_id AS search_event_id, s.search_text,
       (epoch_us(p.event_ts) - epoch_us(s.event_ts)) / 1e6 AS seconds_since
FROM (SELECT * FROM {SILVER_HISTORY} WHERE event_type = 'purchase') p
LEFT JOIN (SELECT * FROM {SILVER_HISTORY} WHERE event_type = 'search') s
  ON s.user_id = p.user_id AND s.event_ts BETWEEN p.event_ts - INTERVAL 168 HOUR AND p.event_ts
QUALIFY row_number() OVER (PARTITION BY p.event_id, p.dt ORDER BY s.event_ts DESC, s.event_id DESC, s.dt DESC) = 1"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return commerce.rfm_scores(silver_history(spark, data_dir))


RFM_SCORES_SQL = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT user_id, ((SELECT max(dt) FROM silver_history) - max(event_ts)::DATE)::INT AS recency_days,
             count(*) AS frequency, {TOTAL_SPEND} AS monetary
      FROM {SILVER_HISTORY} WHERE event_type = 'purchase' GROUP BY user_id)"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are frequently bought together, with confidence and lift."""
    return commerce.frequently_bought_together(silver_history(spark, data_dir))


BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, device.id, event_ts::DATE) AS basket, product_id
          FROM {SILVER_HISTORY} WHERE event_type = 'purchase' AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, a.holders AS baskets_a,
       b.holders AS baskets_b, count(*) / a.holders AS confidence,
       count(*) * (SELECT max(basket) FROM items) / (a.holders * b.holders) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders HAVING count(*) > 1"""
