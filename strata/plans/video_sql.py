"""Reference SQL (DuckDB dialect) for the trending-video queries.

Statements read the landed ``trending_videos`` and ``video_categories``
tables registered as views under their own names.
"""


def _lenient(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract(trim({c}), '^(-?[0-9]+)', 1) AS BIGINT) END")


# Statistics with lenient counters and the region from the path, the row or ''.
TYPED_STATS_CTE = f"""typed AS (
  SELECT video_id, trending_date, title, channel_title,
    {_lenient('category_id')} AS category_id, publish_time, tags,
    {_lenient('views')} AS views, {_lenient('likes')} AS likes,
    {_lenient('dislikes')} AS dislikes, {_lenient('comment_count')} AS comment_count,
    thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed, description,
    coalesce(nullif(regexp_extract(source_path, 'region=([^/]+)', 1), ''), region, '') AS region
  FROM trending_videos
)"""

# Every category item of every document, flattened.
CATEGORY_ITEMS_CTE = """cats AS (
  SELECT CAST(it.id AS BIGINT) AS id, it.kind AS kind, it.etag AS etag,
    it.snippet.channelId AS snippet_channelId, it.snippet.title AS snippet_title,
    it.snippet.assignable AS snippet_assignable
  FROM (SELECT unnest(items) AS it FROM video_categories)
)"""

DEDUPED_CATEGORIES_CTE = """cats1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY snippet_title, etag, snippet_channelId) AS rn FROM cats)
  WHERE rn = 1
)"""

JOINED_CTES = f"""{TYPED_STATS_CTE},
{CATEGORY_ITEMS_CTE},
{DEDUPED_CATEGORIES_CTE},
joined AS (SELECT t.*, c.* FROM typed t JOIN cats1 c ON t.category_id = c.id)"""

VIDEO_ANALYTICS_SQL = f"WITH {JOINED_CTES}\nSELECT * FROM joined"

VIDEO_CATEGORY_JOIN_PLAIN_SQL = f"""WITH {TYPED_STATS_CTE},
{CATEGORY_ITEMS_CTE}
SELECT t.*, c.* FROM typed t JOIN cats c ON t.category_id = c.id"""

VIDEO_QUALITY_RULES_SQL = f"""WITH {JOINED_CTES}
SELECT 'ColumnCount > 0' AS rule, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed
FROM (DESCRIBE SELECT * FROM joined)"""

VIDEO_POPULARITY_SQL = f"""WITH {JOINED_CTES},
sums AS (
  SELECT region, category_id, min(snippet_title) AS category_title, count(*) AS row_count,
    CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
    CAST(sum(dislikes) AS BIGINT) AS dislikes, CAST(sum(comment_count) AS BIGINT) AS comment_count
  FROM joined GROUP BY ALL
),
eng AS (
  SELECT *, CAST(coalesce(likes, 0) AS HUGEINT) + coalesce(dislikes, 0)
    + coalesce(comment_count, 0) AS e FROM sums
)
SELECT region, category_id, category_title, row_count, views, likes, dislikes, comment_count,
  CASE WHEN views <> 0 THEN
    (CASE WHEN (e < 0) <> (views < 0) THEN -1 ELSE 1 END)
    * ((2 * abs(e) * 10000 + abs(views)) // (2 * abs(views))) / 10000.0 END AS engagement_rate
FROM eng"""

VIDEO_STATS_REGISTER_SQL = f"""WITH {TYPED_STATS_CTE}
SELECT region, count(*) AS row_count, CAST(sum(views) AS BIGINT) AS views
FROM typed GROUP BY region"""

TRENDING_DAY_SQL = r"""CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
  THEN CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2)
    || '-' || substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END"""

VIDEO_TOP_BY_REGION_DAY_SQL = f"""WITH {JOINED_CTES},
best AS (
  SELECT region, trending_date, video_id, title, views FROM (
    SELECT region, {TRENDING_DAY_SQL} AS trending_date, video_id, title, views,
      row_number() OVER (PARTITION BY region, {TRENDING_DAY_SQL}, video_id
                         ORDER BY views DESC, title) AS rn
    FROM joined WHERE views IS NOT NULL)
  WHERE rn = 1
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, trending_date
                                    ORDER BY views DESC, video_id) AS INTEGER) AS rank
  FROM best
)
SELECT region, trending_date, rank, video_id, title, views FROM ranked WHERE rank <= 10"""

VIDEO_LATEST_COUNTS_SQL = f"""WITH {TYPED_STATS_CTE},
per_day AS (
  SELECT region, video_id, {TRENDING_DAY_SQL} AS d, max(views) AS views, max(likes) AS likes,
    max(dislikes) AS dislikes, max(comment_count) AS comment_count
  FROM typed GROUP BY ALL
),
last AS (
  SELECT region, video_id, max(d) AS last_trending_date, count(d) AS days_trending
  FROM per_day GROUP BY ALL
)
SELECT l.region, l.video_id, l.last_trending_date, l.days_trending,
  p.views, p.likes, p.dislikes, p.comment_count
FROM last l LEFT JOIN per_day p
  ON p.region = l.region AND p.video_id = l.video_id AND p.d = l.last_trending_date"""

VIDEO_TRENDING_DAYS_SQL = f"""WITH {TYPED_STATS_CTE},
d AS (SELECT region, video_id, {TRENDING_DAY_SQL} AS day, views FROM typed)
SELECT region, video_id, min(day) AS first_trending_date, max(day) AS last_trending_date,
  count(DISTINCT day) AS trending_days, max(views) AS peak_views
FROM d WHERE day IS NOT NULL GROUP BY region, video_id"""

VIDEO_POPULARITY_FACTORS_SQL = f"""WITH {JOINED_CTES},
timed AS (SELECT *, TRY_CAST(publish_time AS TIMESTAMPTZ) AS moment FROM joined WHERE views IS NOT NULL),
levels AS (
  SELECT region, video_id, views, unnest([
    {{'factor': 'category', 'level': snippet_title}},
    {{'factor': 'publish_hour', 'level': CAST(extract(hour FROM moment) AS VARCHAR)}},
    {{'factor': 'publish_weekday', 'level': CAST(extract(isodow FROM moment) AS VARCHAR)}},
    {{'factor': 'tag_count', 'level': CAST(CASE WHEN tags = '[none]' THEN 0 ELSE length(tags) - length(replace(tags, '|', '')) + 1 END AS VARCHAR)}},
    {{'factor': 'comments_disabled', 'level': comments_disabled}},
    {{'factor': 'ratings_disabled', 'level': ratings_disabled}}]) AS f
  FROM timed
),
best AS (SELECT f.factor AS factor, f.level AS level, region, video_id, max(views) AS views FROM levels GROUP BY ALL),
whole AS (SELECT median(views) AS m FROM (SELECT max(views) AS views FROM timed GROUP BY region, video_id))
SELECT factor, level, count(*) AS videos, median(views) AS median_views, median(views) / nullif(any_value(m), 0) AS lift
FROM best, whole GROUP BY factor, level"""


VIDEO_LISTING_SURVIVAL_SQL = f"""WITH {TYPED_STATS_CTE},
stays AS (
  SELECT region, video_id, max(d) - min(d) + 1 AS stay, max(d) < any_value(finish) AS gone
  FROM (SELECT *, max(d) OVER (PARTITION BY region) AS finish FROM (SELECT region, video_id, {TRENDING_DAY_SQL} AS d FROM typed) WHERE d IS NOT NULL)
  GROUP BY region, video_id
),
steps AS (
  SELECT region, stay, count(*) FILTER (gone) AS dropped,
    (SELECT count(*) FROM stays s WHERE s.region IS NOT DISTINCT FROM t.region AND s.stay >= t.stay) AS risk
  FROM stays t GROUP BY region, stay
)
SELECT region, stay::INT AS stay_days, risk AS at_risk, dropped AS dropped_out, product(1 - dropped / risk) OVER (PARTITION BY region ORDER BY stay) AS survival
FROM steps WHERE dropped > 0"""
