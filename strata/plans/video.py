"""Trending-video statistics: typed regional statistics joined with categories.

Regional statistics arrive as header CSV files under ``region=xx`` folders,
with every counter as text; category documents arrive as one JSON object per
region holding an ``items`` array. The job types the counters leniently,
flattens the category items, joins the two on the category id, checks the
result with a quality ruleset and publishes it partitioned by region and
category. Reports (popularity, top videos, latest counters, distinct videos)
read the joined table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.nested import flattened_columns
from strata.functions.numeric import approx_distinct, lenient_bigint, strict_bigint
from strata.functions.temporal import utc_date
from strata.operators.dedup import keep_first
from strata.operators.guards import DataCheckError
from strata.operators.quality import DEFAULT_RULESET, evaluate_rules
from strata.schemas import ddl
from strata.sinks.parquet import register_table, save_as_table, write_partitioned
from strata.session import work_path
from strata.sources.files import read_csv_multiline, read_json_documents
from strata.tables import read_table

# Text columns of a statistics CSV file, in file order.
STATS_CSV = ddl(
    "video_id string, trending_date string, title string, channel_title string, "
    "category_id string, publish_time string, tags string, views string, likes string, "
    "dislikes string, comment_count string, thumbnail_link string, "
    "comments_disabled string, ratings_disabled string, video_error_or_removed string, "
    "description string, region string")

# Counters typed leniently to bigint.
COUNTERS = ("category_id", "views", "likes", "dislikes", "comment_count")

STATS_TYPED = ddl(
    "video_id string, trending_date string, title string, channel_title string, "
    "category_id bigint, publish_time string, tags string, views bigint, likes bigint, "
    "dislikes bigint, comment_count bigint, thumbnail_link string, "
    "comments_disabled string, ratings_disabled string, video_error_or_removed string, "
    "description string, region string")

# One regional category document.
CATEGORY_DOCUMENT = ddl(
    "kind string, etag string, items array<struct<kind string, etag string, id string, "
    "snippet struct<channelId string, title string, assignable boolean>>>")

CATEGORY_COLUMNS = ("id", "kind", "etag", "snippet_channelId", "snippet_title",
                    "snippet_assignable")

# Catalog names of the published tables.
STATS_TABLE = "video_statistics"
CATEGORIES_TABLE = "video_categories_flat"
ANALYTICS_TABLE = "final_analytics"
QUALITY_TABLE = "final_analytics_quality"

# Number of videos listed per region and trending day.
TOP_VIDEOS = 10

# region=xx anywhere in a path
REGION_IN_PATH = r"region=([^/]+)"


# ---------------------------------------------------------------- statistics

def type_statistics(raw: DataFrame, path_column: str = "source_path") -> DataFrame:
    """Counters typed leniently; region from the path, else the row, else ''."""
    from_path = F.nullif(F.regexp_extract(F.col(path_column), REGION_IN_PATH, 1), F.lit(""))
    typed = raw.withColumns({c: lenient_bigint(c) for c in COUNTERS})
    typed = typed.withColumn("region", F.coalesce(from_path, F.col("region"), F.lit("")))
    return typed.select(*STATS_TYPED.fieldNames())


def read_statistics_csv(spark: SparkSession, csv_root: str) -> DataFrame:
    """Every statistics CSV file under ``csv_root``, typed."""
    return type_statistics(read_csv_multiline(spark, csv_root, STATS_CSV))


def read_typed_statistics(spark: SparkSession, path: str) -> DataFrame:
    """The typed statistics dataset; the empty region is stored as the null partition."""
    df = spark.read.parquet(path)
    return df.withColumn("region", F.coalesce("region", F.lit(""))) \
        .select(*STATS_TYPED.fieldNames())


def publish_statistics(spark: SparkSession, typed: DataFrame, path: str,
                       table: str = STATS_TABLE) -> DataFrame:
    """Overwrite the typed dataset partitioned by region, register it, read it back."""
    write_partitioned(typed, path, ["region"])
    register_table(spark, table, path)
    return read_typed_statistics(spark, path)


def video_stats_typed(spark: SparkSession, csv_root: str, out_path: str | None = None) -> DataFrame:
    """Type the regional statistics CSV files and publish them as Parquet."""
    out_path = out_path or work_path(spark, "video_statistics")
    return publish_statistics(spark, read_statistics_csv(spark, csv_root), out_path)


def landed_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed statistics of the landed statistics table of a data folder."""
    return type_statistics(read_table(spark, source_dir, "trending_videos"))


def video_stats_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish typed statistics, register them by name and query the table by name."""
    path = work_path(spark, "video_statistics")
    write_partitioned(landed_statistics(spark, source_dir), path, ["region"])
    register_table(spark, STATS_TABLE, path)
    return spark.sql(f"""
        SELECT coalesce(region, '') AS region, count(*) AS row_count, sum(views) AS views
        FROM {STATS_TABLE} GROUP BY region""")


# ---------------------------------------------------------------- categories

def flatten_categories(documents: DataFrame) -> DataFrame:
    """One row per item of every document, nested fields as ``parent_child`` columns.

    Document-level fields are dropped; ``id`` stays text until checked.
    """
    items = documents.select(F.inline("items"))
    flat = items.select(*flattened_columns(items.schema))
    return flat.select(*CATEGORY_COLUMNS)


def check_category_ids(flat: DataFrame) -> DataFrame:
    """Cast ``id`` to bigint, failing the job when any id is null or not an integer."""
    typed = flat.withColumn("id", strict_bigint("id"))
    if not typed.where(F.col("id").isNull()).isEmpty():
        raise DataCheckError("category items: null or non-integer id")
    return typed


def video_categories_flatten(spark: SparkSession, documents_root: str,
                             out_path: str | None = None) -> DataFrame:
    """Flatten every category document, check the ids, publish as a table."""
    flat = check_category_ids(flatten_categories(
        read_json_documents(spark, documents_root, CATEGORY_DOCUMENT)))
    out_path = out_path or work_path(spark, "video_categories")
    save_as_table(flat, CATEGORIES_TABLE, out_path)
    return spark.read.parquet(out_path).select(*CATEGORY_COLUMNS)


def landed_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened, checked category items of the landed category table."""
    return check_category_ids(flatten_categories(
        read_table(spark, source_dir, "video_categories")))


def dedupe_categories(categories: DataFrame) -> DataFrame:
    """One category per id: the smallest title, then etag, then channel."""
    return keep_first(categories, ["id"], ["snippet_title", "etag", "snippet_channelId"])


# ---------------------------------------------------------------- join and publish

def join_categories(stats: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner join on ``category_id = id``, keeping both keys and all columns."""
    joined = stats.join(categories, stats["category_id"] == categories["id"])
    return joined.select(*STATS_TYPED.fieldNames(), *CATEGORY_COLUMNS)


def analytics_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed statistics joined with deduplicated categories."""
    return join_categories(landed_statistics(spark, source_dir),
                           dedupe_categories(landed_categories(spark, source_dir)))


def publish_analytics(spark: SparkSession, joined: DataFrame, path: str,
                      quality_path: str, rules=DEFAULT_RULESET) -> DataFrame:
    """Evaluate the ruleset, publish its outcome, then publish the joined table.

    The outcome never blocks the write. The table is Snappy Parquet partitioned
    by region and category, overwritten on every run, and registered by name.
    """
    outcome = evaluate_rules(joined, rules)
    save_as_table(outcome, QUALITY_TABLE, quality_path)
    save_as_table(joined.hint("rebalance", "region", "category_id"), ANALYTICS_TABLE, path,
                  partition_by=["region", "category_id"])
    published = spark.table(ANALYTICS_TABLE)
    return published.withColumn("region", F.coalesce("region", F.lit(""))).select(*joined.columns)


def video_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join, check and publish the trending-video table; return it read back."""
    return publish_analytics(spark, analytics_rows(spark, source_dir),
                             work_path(spark, "final_analytics"),
                             work_path(spark, "final_analytics_quality"))


def video_category_join_plain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics joined with every category entry; duplicate ids multiply rows."""
    return join_categories(landed_statistics(spark, source_dir),
                           landed_categories(spark, source_dir))


def video_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published quality outcome of the joined video table."""
    video_analytics(spark, source_dir)
    return spark.table(QUALITY_TABLE).select("rule", "observed", "passed")


# ---------------------------------------------------------------- reports

def trending_day(c) -> F.Column:
    """``yy.dd.MM`` text to a date in 20yy; null when invalid."""
    parts = F.regexp_extract(c, r"^([0-9]{2})\.([0-9]{2})\.([0-9]{2})$", 0)
    iso = F.concat(F.lit("20"), F.substring(parts, 1, 2), F.lit("-"),
                   F.substring(parts, 7, 2), F.lit("-"), F.substring(parts, 4, 2))
    return F.when(parts != "", F.try_to_date(iso, "yyyy-MM-dd"))


def popularity_rows(joined: DataFrame) -> DataFrame:
    """Per (region, category): rows, counter sums and an engagement rate."""
    sums = (joined.groupBy("region", "category_id")
            .agg(F.min("snippet_title").alias("category_title"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.sum("views").alias("views"), F.sum("likes").alias("likes"),
                 F.sum("dislikes").alias("dislikes"),
                 F.sum("comment_count").alias("comment_count")))
    engaged = (F.coalesce("likes", F.lit(0)) + F.coalesce("dislikes", F.lit(0))
               + F.coalesce("comment_count", F.lit(0))).cast("decimal(20,0)")
    # decimal(20,0) operands keep 18 fractional digits in the quotient before rounding
    rate = F.when(F.col("views") != 0,
                  F.round(engaged / F.col("views").cast("decimal(20,0)"), 4).cast("double"))
    return sums.withColumn("engagement_rate", rate)


def video_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Popularity per region and category over the joined table."""
    return popularity_rows(analytics_rows(spark, source_dir))


def factor_rows(joined: DataFrame) -> DataFrame:
    """Per factor and level: videos, their median views, and that median against the one over all videos.

    A video counts once per region and level, with its greatest views there.
    """
    seen = joined.where(F.col("views").isNotNull())
    published = F.try_to_timestamp("publish_time", F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]X"))
    hour = F.floor(F.pmod(F.unix_seconds(published), F.lit(86400)) / 3600)
    tags = F.when(F.col("tags") == "[none]", 0).otherwise(F.length("tags") - F.length(F.replace("tags", F.lit("|"))) + 1)
    levels = {"category": F.col("snippet_title"), "publish_hour": hour, "publish_weekday": F.weekday(utc_date(published)) + 1, "tag_count": tags,
              "comments_disabled": F.col("comments_disabled"), "ratings_disabled": F.col("ratings_disabled")}
    factors = F.explode(F.array(*[F.struct(F.lit(k).alias("factor"), c.cast("string").alias("level")) for k, c in levels.items()]))
    best = (seen.select("region", "video_id", "views", factors.alias("f"))
            .groupBy("f.factor", "f.level", "region", "video_id").agg(F.max("views").alias("views")))
    whole = seen.groupBy("region", "video_id").agg(F.max("views").alias("views")).agg(F.median("views")).first()[0]
    return best.groupBy("factor", "level").agg(F.count("*").alias("videos"), F.median("views").alias("median_views")).withColumn(
        "lift", F.try_divide("median_views", F.lit(whole).cast("double")))


def video_popularity_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which traits of a trending video go with high view counts."""
    return factor_rows(analytics_rows(spark, source_dir))


def top_videos_rows(joined: DataFrame, k: int = TOP_VIDEOS) -> DataFrame:
    """The ``k`` most viewed videos per (region, trending day).

    Each video counts once per day with its largest views (smallest title among
    those rows). The rank filter lets Spark keep only the top rows of each
    group in every task before the shuffle.
    """
    best = (joined.where(F.col("views").isNotNull())
            .withColumn("trending_date", trending_day("trending_date"))
            .groupBy("region", "trending_date", "video_id")
            .agg(F.min(F.struct((-F.col("views")).alias("neg_views"),
                                F.col("title").alias("title"))).alias("best"))
            .select("region", "trending_date", "video_id",
                    F.col("best.title").alias("title"),
                    (-F.col("best.neg_views")).alias("views")))
    order = Window.partitionBy("region", "trending_date").orderBy(
        F.col("views").desc(), F.col("video_id").asc())
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("region", "trending_date", "rank", "video_id", "title", "views"))


def video_top_by_region_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten videos by views per region and trending day."""
    return top_videos_rows(analytics_rows(spark, source_dir))


def latest_counts_rows(typed: DataFrame) -> DataFrame:
    """Per (region, video): last trending day, days trending and that day's counters."""
    per_day = (typed.withColumn("day", trending_day("trending_date"))
               .groupBy("region", "video_id", "day")
               .agg(*[F.max(c).alias(c) for c in ("views", "likes", "dislikes", "comment_count")]))
    latest = F.max_by(F.struct("views", "likes", "dislikes", "comment_count"), "day")
    return (per_day.groupBy("region", "video_id")
            .agg(F.max("day").alias("last_trending_date"),
                 F.count("day").alias("days_trending"),
                 latest.alias("last"))
            .select("region", "video_id", "last_trending_date", "days_trending",
                    "last.views", "last.likes", "last.dislikes", "last.comment_count"))


def video_latest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest counters of each video per region."""
    return latest_counts_rows(landed_statistics(spark, source_dir))


def distinct_videos_rows(joined: DataFrame) -> DataFrame:
    """Estimated distinct videos per (region, category)."""
    return joined.groupBy("region", "category_id").agg(
        approx_distinct("video_id").alias("approx_videos"))


def video_distinct_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct trending videos per region and category."""
    return distinct_videos_rows(analytics_rows(spark, source_dir))


def trending_days_rows(stats: DataFrame) -> DataFrame:
    """Per region and video: first and last trending day, distinct days and peak views.

    Rows whose trending date does not parse are left out. The distinct-day
    count is planned as a two-level aggregate, so each (video, day) collapses
    map-side before the shuffle.
    """
    dated = stats.withColumn("_day", trending_day("trending_date")).where(
        F.col("_day").isNotNull())
    return (dated.groupBy("region", "video_id")
            .agg(F.min("_day").alias("first_trending_date"),
                 F.max("_day").alias("last_trending_date"),
                 F.countDistinct("_day").alias("trending_days"),
                 F.max("views").alias("peak_views")))


def video_trending_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each video stays on its region's trending list."""
    return trending_days_rows(landed_statistics(spark, source_dir))


def listing_survival_rows(typed: DataFrame) -> DataFrame:
    """Per region and length of stay: the videos listed that long or longer, those that then dropped out, and the share that stays longer.

    A video that is listed on the region's last day hasn't dropped out: it counts among those at risk up to its stay so
    far. The windows run over one row for each region and number of days.
    """
    dated = typed.withColumn("day", trending_day("trending_date")).where(F.col("day").isNotNull())
    stays = dated.groupBy("region", "video_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    ends = dated.groupBy(F.col("region").alias("_region")).agg(F.max("day").alias("end"))
    lengths = (stays.join(F.broadcast(ends), F.col("region").eqNullSafe(F.col("_region")))
               .groupBy("region", (F.datediff("last", "first") + 1).alias("stay_days"))
               .agg(F.count(F.lit(1)).alias("videos"), F.count_if(F.col("last") < F.col("end")).alias("dropped_out")))
    by_length = Window.partitionBy("region").orderBy("stay_days")
    at_risk = F.sum("videos").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = lengths.withColumn("at_risk", at_risk).where("dropped_out > 0").withColumn("stays", 1 - F.col("dropped_out") / F.col("at_risk"))
    survival = F.aggregate(F.collect_list("stays").over(by_length), F.lit(1.0), lambda product, share: product * share)
    return left.select("region", "stay_days", "at_risk", "dropped_out", survival.alias("survival"))


def video_listing_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long videos stay on the trending list of a region."""
    return listing_survival_rows(landed_statistics(spark, source_dir))
