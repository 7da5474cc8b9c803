"""Reference SQL (DuckDB dialect) for the reports on people, sellers and freight."""

from strata.plans.orders_sql import SILVER_CTES


def _share(part: str, whole: str) -> str:
    """Exact rounding half up to 4 places of two sums of whole numbers."""
    return f"CASE WHEN {whole} <> 0 THEN CAST((2 * CAST({part} AS HUGEINT) * 10000 + {whole}) // (2 * {whole}) AS DOUBLE) / 10000 END"


LOCATED_CTES = f"""{SILVER_CTES},
places AS (
  SELECT prefix, avg(lat) AS lat, avg(lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng FROM shop_geolocation)
  GROUP BY prefix
),
located AS (
  SELECT s.*, lower(trim(v.seller_city)) AS seller_city, v.seller_state, a.lat AS seller_lat, a.lng AS seller_lng,
    c.lat AS customer_lat, c.lng AS customer_lng,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - a.lng) / 2), 2)
      + CASE WHEN a.lat IS NULL OR c.lat IS NULL THEN NULL ELSE 0 END))) AS km
  FROM silver s
  LEFT JOIN shop_sellers v ON v.seller_id = s.seller_id
  LEFT JOIN places a ON a.prefix = v.seller_zip_code_prefix
  LEFT JOIN shop_buyers b ON b.customer_id = s.customer_id
  LEFT JOIN places c ON c.prefix = b.customer_zip_code_prefix
  WHERE s.order_item_id IS NOT NULL
)"""

ORDER_LINES_LOCATED_SQL = f"""WITH {LOCATED_CTES}
SELECT order_id, order_item_id, customer_id, customer_city, customer_state, customer_lat, customer_lng, seller_id, seller_city, seller_state,
  seller_lat, seller_lng, CASE WHEN seller_lat IS NOT NULL AND customer_lat IS NOT NULL THEN km END AS distance_km, price, freight_value
FROM located"""

FREIGHT_LANES_SQL = f"""WITH {LOCATED_CTES},
delivered AS (
  SELECT seller_state, customer_state, sum(days) AS days, count(days) AS n
  FROM (SELECT DISTINCT seller_state, customer_state, order_id,
          CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS days FROM located)
  GROUP BY seller_state, customer_state
),
lanes AS (
  SELECT seller_state, customer_state, count(*) AS order_lines, count(DISTINCT order_id) AS orders, sum(freight_value) AS freight_total,
    sum(price) AS price_total, avg(CASE WHEN seller_lat IS NOT NULL AND customer_lat IS NOT NULL THEN km END) AS avg_distance_km
  FROM located GROUP BY seller_state, customer_state
)
SELECT l.seller_state, l.customer_state, order_lines, orders, freight_total, price_total,
  {_share('CAST(freight_total * 100 AS HUGEINT)', 'CAST(price_total * 100 AS HUGEINT)')} AS freight_share,
  avg_distance_km, CASE WHEN n > 0 THEN CAST((2 * days * 100 + n) // (2 * n) AS DOUBLE) / 100 END AS avg_days_to_deliver
FROM lanes l JOIN delivered d ON d.seller_state IS NOT DISTINCT FROM l.seller_state AND d.customer_state IS NOT DISTINCT FROM l.customer_state"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""WITH {SILVER_CTES},
months AS (
  SELECT seller_id, order_month, count(DISTINCT order_id) AS delivered_orders,
    count(DISTINCT CASE WHEN is_late = 1 THEN order_id END) AS late_orders
  FROM silver WHERE order_item_id IS NOT NULL AND order_status = 'delivered' AND order_month IS NOT NULL
  GROUP BY seller_id, order_month
)
SELECT m.seller_id, order_month, lower(trim(seller_city)) AS seller_city, seller_state, delivered_orders, late_orders,
  {_share('late_orders', 'delivered_orders')} AS late_share
FROM months m LEFT JOIN shop_sellers s ON s.seller_id = m.seller_id"""

BUYER_COHORT_RETENTION_SQL = f"""WITH {SILVER_CTES},
known AS (
  SELECT *, min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
  FROM silver WHERE customer_unique_id IS NOT NULL AND order_month IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM known GROUP BY cohort_month),
cells AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since,
    count(DISTINCT customer_unique_id) AS buyers, count(DISTINCT order_id) AS orders, coalesce(sum(item_total), 0) AS revenue
  FROM known GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, buyers, orders, revenue, {_share('buyers', 'cohort_size')} AS retention
FROM cells JOIN sizes USING (cohort_month)"""
