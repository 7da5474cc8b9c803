"""Reference SQL (DuckDB dialect) for the marketplace order queries.

Statements read the landed ``shop_*`` and ``category_translation`` tables
registered as views under their own names.
"""


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') END")


PRODUCTS_TRANSLATED_CTE = """products_t AS (
  SELECT p.product_id, c.product_category_name, t.product_category_name_english,
    p.product_name_length, p.product_description_length, p.product_photos_qty,
    p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM shop_products p
  CROSS JOIN LATERAL (SELECT lower(nullif(trim(p.product_category_name), ''))
                        AS product_category_name) c
  LEFT JOIN category_translation t ON t.product_category_name = c.product_category_name
)"""

SILVER_CTES = f"""orders_clean AS (
  SELECT DISTINCT nullif(trim(order_id), '') AS order_id,
    nullif(trim(customer_id), '') AS customer_id,
    lower(nullif(trim(order_status), '')) AS order_status,
    {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
    {_ts('order_approved_at')} AS order_approved_at,
    {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
    {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM shop_orders WHERE nullif(trim(order_id), '') IS NOT NULL
),
{PRODUCTS_TRANSLATED_CTE},
pay AS (
  SELECT order_id, sum(payment_value) AS payment_total, count(*) AS payment_rows
  FROM shop_payments GROUP BY order_id
),
rev AS (
  SELECT order_id, count(*) AS review_count,
    CASE WHEN count(review_score) > 0 THEN (2 * sum(review_score) * 100 + count(review_score))
      // (2 * count(review_score)) / 100.0 END AS review_score_avg
  FROM shop_reviews GROUP BY order_id
),
silver AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
    o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
    o.order_estimated_delivery_date, b.customer_unique_id,
    lower(trim(b.customer_city)) AS customer_city, b.customer_state,
    i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
    i.price + i.freight_value AS item_total,
    p.product_category_name, p.product_category_name_english,
    pay.payment_total, coalesce(pay.payment_rows, 0) AS payment_rows,
    coalesce(rev.review_count, 0) AS review_count, rev.review_score_avg,
    CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
    CAST(CAST(o.order_delivered_carrier_date AS DATE)
         - CAST(o.order_purchase_timestamp AS DATE) AS INTEGER) AS days_to_ship,
    CASE WHEN o.order_delivered_customer_date IS NULL OR o.order_purchase_timestamp IS NULL
         THEN NULL
         WHEN CAST(o.order_delivered_customer_date AS DATE)
              - CAST(o.order_purchase_timestamp AS DATE) > 30 THEN 1 ELSE 0 END AS is_late
  FROM orders_clean o
  LEFT JOIN shop_order_items i USING (order_id)
  LEFT JOIN pay USING (order_id)
  LEFT JOIN rev USING (order_id)
  LEFT JOIN shop_buyers b ON b.customer_id = o.customer_id
  LEFT JOIN products_t p ON p.product_id = i.product_id
)"""

ORDERS_SILVER_SQL = f"WITH {SILVER_CTES}\nSELECT * FROM silver"

SALES_SUMMARY_SQL = f"""WITH {SILVER_CTES}
SELECT order_month, product_category_name_english, count(DISTINCT order_id) AS orders,
  count(*) AS items, sum(item_total) AS revenue
FROM silver WHERE order_item_id IS NOT NULL GROUP BY ALL"""

DELIVERY_PERFORMANCE_MONTHLY_SQL = f"""WITH {SILVER_CTES},
per_order AS (
  SELECT DISTINCT order_id, order_status, order_month, is_late,
    CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS days
  FROM silver
),
m AS (
  SELECT order_month, count(*) AS delivered_orders,
    count(*) FILTER (WHERE is_late = 1) AS late_orders,
    sum(CAST(days AS HUGEINT)) AS days_sum, count(days) AS days_n
  FROM per_order WHERE order_status = 'delivered' AND order_month IS NOT NULL GROUP BY ALL
)
SELECT order_month, delivered_orders, late_orders,
  (2 * late_orders * 10000 + delivered_orders) // (2 * delivered_orders) / 10000.0 AS late_share,
  CASE WHEN days_n > 0 THEN sign(days_sum) * ((2 * abs(days_sum) * 100 + days_n)
    // (2 * days_n)) / 100.0 END AS avg_days_to_deliver
FROM m"""

CATEGORY_REVIEW_SCORES_SQL = f"""WITH {SILVER_CTES},
scores AS (
  SELECT order_id,
    (2 * CAST(sum(review_score) AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT)
      + count(review_score)) // (2 * count(review_score)) AS score18
  FROM shop_reviews WHERE review_score IS NOT NULL GROUP BY order_id
),
pairs AS (
  SELECT DISTINCT product_category_name_english, order_id FROM silver
  WHERE order_item_id IS NOT NULL
),
c AS (
  SELECT p.product_category_name_english, count(*) AS reviewed_orders,
    sum(s.score18) AS total18
  FROM pairs p JOIN scores s USING (order_id) GROUP BY ALL
),
m AS (
  SELECT *, (2 * total18 + reviewed_orders) // (2 * reviewed_orders) AS mean18 FROM c
)
SELECT product_category_name_english, reviewed_orders,
  (2 * ((2 * mean18 + 1000000) // 2000000) + 10000000000) // 20000000000 / 100.0
    AS avg_review_score
FROM m"""

ORDER_TOTALS_CHECK_SQL = """WITH ids AS (
  SELECT DISTINCT nullif(trim(order_id), '') AS order_id FROM shop_orders
  WHERE nullif(trim(order_id), '') IS NOT NULL
),
it AS (SELECT order_id, sum(price + freight_value) AS items_total
       FROM shop_order_items GROUP BY order_id),
pa AS (SELECT order_id, sum(payment_value) AS payments_total FROM shop_payments GROUP BY order_id)
SELECT order_id, items_total, payments_total,
  CASE WHEN items_total IS NULL THEN 'no_items'
       WHEN payments_total IS NULL THEN 'no_payments'
       WHEN items_total = payments_total THEN 'match' ELSE 'mismatch' END AS "check"
FROM ids LEFT JOIN it USING (order_id) LEFT JOIN pa USING (order_id)"""

PAYMENTS_PREVIEW_SQL = """SELECT order_id, payment_sequential, payment_type, payment_installments,
  payment_value
FROM shop_payments
ORDER BY order_id, payment_sequential, payment_type, payment_installments, payment_value
LIMIT 5"""

PRODUCTS_TRANSLATED_SQL = f"WITH {PRODUCTS_TRANSLATED_CTE}\nSELECT * FROM products_t"

TRANSLATIONS_SQL = """SELECT product_category_name, product_category_name_english
FROM category_translation"""

PAYMENT_MIX_MONTHLY_SQL = f"""WITH {SILVER_CTES},
om AS (
  SELECT order_id, min(date_trunc('month', order_purchase_timestamp))::date AS order_month
  FROM orders_clean GROUP BY order_id
)
SELECT om.order_month, p.payment_type, count(DISTINCT p.order_id) AS orders,
  count(*) AS payments, sum(p.payment_value) AS total_value,
  sum(p.payment_installments)::bigint AS installments
FROM shop_payments p LEFT JOIN om ON om.order_id = p.order_id
GROUP BY om.order_month, p.payment_type"""
