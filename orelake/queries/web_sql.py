"""DuckDB reference SQL for the web analytics queries."""

from orelake.entities import FUNNEL_STEPS

_SESSION_EVENTS = """
session_events AS (
    SELECT * REPLACE (trim(session_id, ' ') AS session_id),
        nullif(regexp_extract(page_url, '^[^?#]*'), '') AS page
    FROM stored_events WHERE trim(session_id, ' ') <> '')"""

_PAGE_EVENTS = f"""{_SESSION_EVENTS},
page_events AS MATERIALIZED (
    SELECT page, lead(page) OVER w AS next_page, lead(event_type) OVER w AS next_type,
        (epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp)) / 1e6 AS seconds
    FROM session_events WHERE page IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id))"""

_STEPS_REACHED = ",".join(
    f"""
step_{step} AS (
    SELECT session_id, min(event_timestamp) AS reached_at
    FROM session_events JOIN step_{step - 1} s USING (session_id)
    WHERE event_type = '{event_type}' AND event_timestamp >= s.reached_at GROUP BY session_id)"""
    for step, event_type in enumerate(FUNNEL_STEPS, 1)
)
_STEP_COUNTS = " UNION ALL ".join(
    f"SELECT {step}, '{event_type}', count(*) FROM step_{step}"
    for step, event_type in enumerate(FUNNEL_STEPS, 1)
)
ORDERED_FUNNEL = f"""
WITH {_SESSION_EVENTS},
step_0 AS (SELECT session_id, min(event_timestamp) AS reached_at FROM session_events GROUP BY 1),
{_STEPS_REACHED},
counts (step_no, event_type, session_count) AS ({_STEP_COUNTS})
SELECT *, session_count / nullif(lag(session_count) OVER w, 0) AS step_rate,
    session_count / nullif(first(session_count) OVER w, 0) AS overall_rate
FROM counts WINDOW w AS (ORDER BY step_no)"""

SESSION_SUMMARY = f"""
WITH {_SESSION_EVENTS}
SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    last(user_id ORDER BY event_timestamp, event_id) AS last_user_id,
    first(page ORDER BY event_timestamp, event_id) FILTER (page IS NOT NULL) AS entry_page,
    last(page ORDER BY event_timestamp, event_id) FILTER (page IS NOT NULL) AS exit_page,
    count(DISTINCT page) AS page_count, count(*) FILTER (event_type = 'purchase') > 0 AS purchased,
    count(*) FILTER (event_type = 'bounce') > 0 AS bounced
FROM session_events GROUP BY session_id"""

ABANDONED_CARTS = f"""
WITH {_SESSION_EVENTS},
carts AS (
    SELECT session_id, user_id, event_timestamp AS cart_at, event_id,
        count(*) OVER (PARTITION BY session_id) AS cart_adds
    FROM session_events WHERE event_type = 'add_to_cart'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY session_id ORDER BY event_timestamp DESC, event_id DESC))
SELECT session_id, user_id, cart_at, cart_adds,
    (SELECT page_url FROM session_events v
        WHERE v.session_id = c.session_id AND event_type = 'product_view'
            AND (v.event_timestamp < c.cart_at
                OR v.event_timestamp = c.cart_at AND v.event_id < c.event_id)
        ORDER BY v.event_timestamp DESC, v.event_id DESC LIMIT 1) AS last_product_url
FROM carts c
WHERE NOT EXISTS (
    SELECT 1 FROM stored_events p
    WHERE p.event_type = 'purchase'
        AND p.event_timestamp BETWEEN c.cart_at AND c.cart_at + INTERVAL 24 HOUR
        AND (trim(p.session_id, ' ') = c.session_id
            OR p.user_id = c.user_id AND c.user_id <> 'U-00000000'))"""

PAGE_TRANSITIONS = f"""
WITH {_PAGE_EVENTS}
SELECT page AS from_page, next_page AS to_page, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY page) AS move_share,
    median(seconds) AS median_seconds
FROM page_events WHERE next_page IS NOT NULL GROUP BY page, next_page"""

_RANK_ITERATIONS = ",".join(f"""
ranks_{iteration} AS MATERIALIZED (
    SELECT p.page, 0.15 / p.n + 0.85 * (
        coalesce(sum(r.importance * l.share), 0)
        + (SELECT coalesce(sum(importance), 0)
            FROM ranks_{iteration - 1} ANTI JOIN links USING (page)) / p.n) AS importance
    FROM all_pages p
    LEFT JOIN links l ON l.next_page = p.page LEFT JOIN ranks_{iteration - 1} r ON r.page = l.page
    GROUP BY p.page, p.n)""" for iteration in range(1, 21))
PAGE_IMPORTANCE = f"""
WITH {_PAGE_EVENTS},
all_pages AS MATERIALIZED (SELECT page, count(*) OVER () AS n FROM page_events GROUP BY page),
links AS MATERIALIZED (
    SELECT page, next_page, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
    FROM page_events WHERE next_page IS NOT NULL GROUP BY page, next_page),
ranks_0 AS (SELECT page, 1 / n AS importance FROM all_pages),
{_RANK_ITERATIONS}
SELECT page, (SELECT count(*) FROM page_events e WHERE e.next_page = r.page) AS moves_in, importance
FROM ranks_20 r"""

_PROBABILITY_ITERATIONS = ",".join(
    f"""
chances_{iteration} AS MATERIALIZED (
    SELECT e.page, count(*) AS visit_count,
        avg(if(next_type = 'purchase', 1, coalesce(c.purchase_probability, 0)))
            AS purchase_probability
    FROM page_events e LEFT JOIN chances_{iteration - 1} c ON c.page = e.next_page GROUP BY e.page)"""
    for iteration in range(1, 16)
)
PAGE_PURCHASE_PROBABILITY = f"""
WITH {_PAGE_EVENTS},
chances_0 AS (SELECT DISTINCT page, 0::DOUBLE AS purchase_probability FROM page_events),
{_PROBABILITY_ITERATIONS}
SELECT * FROM chances_15"""

ACTIVE_USERS = """
WITH visits AS (
    SELECT *, min(seen_on) OVER (PARTITION BY user_id) AS first_seen_on
    FROM (SELECT DISTINCT user_id, event_timestamp::DATE AS seen_on FROM stored_events))
SELECT activity_date, count(DISTINCT user_id) FILTER (seen_on = activity_date) AS daily_users,
    count(DISTINCT user_id) FILTER (seen_on >= activity_date - 6) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (first_seen_on = activity_date) AS new_users
FROM (SELECT DISTINCT seen_on AS activity_date FROM visits)
JOIN visits ON seen_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date"""

CAMPAIGN_ATTRIBUTION = """
WITH touches AS (
    SELECT *, regexp_extract(page_url, '[?&]utm_campaign=([^&#]*)', 1) AS campaign
    FROM stored_events WHERE campaign <> '')
SELECT order_id, order_date, amount, campaign, event_id AS touch_event_id,
    event_timestamp AS touched_at
FROM stored_orders LEFT JOIN customer_lookup c USING (customer_id)
LEFT JOIN touches t
    ON t.user_id = c.user_id AND event_timestamp::DATE BETWEEN order_date - 7 AND order_date
WHERE status = 'COMPLETED'
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY event_timestamp DESC, event_id DESC)"""

VIEW_CONVERSION = """
WITH seen AS (
    SELECT regexp_extract(page_url, '^[^?#]*') AS page, user_id
    FROM stored_events WHERE event_type = 'product_view'),
sold AS (SELECT product_name AS name, amount FROM stored_orders WHERE status = 'COMPLETED'),
counted AS (
    SELECT product_name, category,
        (SELECT count(*) FROM seen WHERE page = page_path) AS view_count,
        (SELECT count(DISTINCT user_id) FROM seen WHERE page = page_path) AS viewer_count,
        (SELECT count(*) FROM sold WHERE name = product_name) AS completed_orders,
        (SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) FROM sold WHERE name = product_name)
            AS revenue
    FROM product_catalog)
SELECT *, completed_orders / nullif(view_count, 0) AS orders_per_view FROM counted"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {_SESSION_EVENTS},
members AS (SELECT DISTINCT session_id, user_id FROM session_events WHERE user_id <> 'U-00000000'),
spokes AS (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY session_id) AS hub FROM members),
links (a, b) AS (SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes),
reached (user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM stored_events
    WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id"""
