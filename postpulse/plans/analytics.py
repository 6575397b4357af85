"""Further reports over the clean tables: full count tables, shares, tiers,
tags, map cells, trends, poster activity and sign-up cohorts.

As in :mod:`postpulse.plans.reports`, joins on ``ind`` keep their
multiplicity through weights (see :mod:`postpulse.operators.weighted`), and
per-group winners come from map-side combined aggregates rather than windows
wherever a group can be large. Windows are used only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.rules import follower_tier, split_tags, utc_wall_clock, utc_year
from postpulse.operators.quantiles import exact_lower_quantile, null_safe_join
from postpulse.operators.ranking import best_per_group, top_k_per_group
from postpulse.operators.spread_join import spread_join
from postpulse.operators.weighted import WEIGHT, weigh, weighted_join
from postpulse.plans.reports import category_counts, load_clean, with_age_group
from postpulse.session import materialize, new_work_folder
from postpulse.sources.sinks import store_table

_BY_CATEGORY_COUNT = [("category_count", "desc", "last"), ("category", "asc", "last")]
_TOP_FOLLOWERS = [("follower_count", "desc", "last"), ("poster_name", "asc", "last")]


def category_counts_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined post rows and non-NULL category values per (country, category)."""
    return category_counts(posts, geo.select("ind", "country"), ["country"]) \
        .select("country", "category", "post_rows", "category_count")


def top3_categories_by_country(posts: DataFrame, geo: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most posted categories per country, ranked 1..k without ties."""
    counts = category_counts(posts, geo.select("ind", "country"), ["country"])
    return top_k_per_group(counts, ["country"], _BY_CATEGORY_COUNT, k) \
        .select("country", F.col("rank").cast("int").alias("rank"), "category", "category_count")


def top_poster_by_category(posts: DataFrame) -> DataFrame:
    """Most followed poster per category, with the poster's post count there."""
    best = best_per_group(posts, ["category"], _TOP_FOLLOWERS, ["poster_name", "follower_count"])
    per_poster = posts.groupBy("category", "poster_name").agg(F.count(F.lit(1)).alias("posts"))
    return null_safe_join(best, per_poster, ["category", "poster_name"], "left") \
        .select("category", "poster_name", "follower_count", "posts")


def media_mix_by_category(posts: DataFrame) -> DataFrame:
    """Posts per (category, media kind) and their share of the category."""
    counts = posts.groupBy("category", "is_image_or_video").agg(
        F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("posts") / total)


def posts_by_country_year(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined post rows per (country, post year)."""
    g = weigh(geo.select("ind", "country", utc_year("timestamp").alias("post_year")),
              ["ind", "country", "post_year"])
    joined = weighted_join(weigh(posts.select("ind"), ["ind"]), g)
    return joined.groupBy("country", "post_year").agg(F.sum(WEIGHT).alias("posts"))


def category_share_by_year(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Each category's share of a post year's joined rows."""
    g = weigh(geo.where(F.col("timestamp").isNotNull())
              .select("ind", utc_year("timestamp").alias("post_year")), ["ind", "post_year"])
    p = weigh(posts.where(F.col("category").isNotNull()).select("ind", "category"),
              ["ind", "category"])
    counts = weighted_join(p, g).groupBy("post_year", "category").agg(
        F.sum(WEIGHT).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("post_year"))
    return counts.withColumn("share", F.col("posts") / total)


def users_by_age_group(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct posting users (user_name, date_joined) and joined rows per age group."""
    u = weigh(with_age_group(users).select("ind", "user_name", "date_joined", "age_group"),
              ["ind", "user_name", "date_joined", "age_group"])
    joined = weighted_join(weigh(posts.select("ind"), ["ind"]), u)
    return joined.groupBy("age_group").agg(
        F.count_distinct(F.struct("user_name", "date_joined")).alias("users"),
        F.sum(WEIGHT).alias("posts"))


def age_group_mix_by_country(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Joined rows per (country, age group) of the three-way join, and the
    share of the country's rows."""
    joined = weighted_join(
        weigh(posts.select("ind"), ["ind"]),
        weigh(geo.select("ind", "country"), ["ind", "country"]),
        weigh(with_age_group(users).select("ind", "age_group"), ["ind", "age_group"]))
    counts = joined.groupBy("country", "age_group").agg(F.sum(WEIGHT).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("posts") / total)


def median_followers_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Exact lower median follower count over distinct (country, poster_name,
    follower_count) tuples, and distinct non-NULL posters, per country."""
    p = posts.select("ind", "poster_name", "follower_count").distinct()
    g = geo.select("ind", "country").distinct()
    tuples = materialize(
        p.join(g, "ind").select("country", "poster_name", "follower_count").distinct())
    posters = tuples.groupBy("country").agg(F.count_distinct("poster_name").alias("posters"))
    medians = exact_lower_quantile(tuples, ["country"], "follower_count", 0.5,
                                   "median_follower_count")
    return null_safe_join(posters, medians, ["country"], "left") \
        .select("country", F.col("median_follower_count").cast("int"), "posters")


def follower_tiers_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct posters per follower tier and country; a poster's count in a
    country is its largest clean follower count there."""
    p = posts.where(F.col("poster_name").isNotNull() & F.col("follower_count").isNotNull()) \
        .groupBy("ind", "poster_name").agg(F.max("follower_count").alias("follower_count"))
    g = geo.select("ind", "country").distinct()
    best = p.join(g, "ind").groupBy("country", "poster_name") \
        .agg(F.max("follower_count").alias("follower_count"))
    return best.groupBy("country", follower_tier("follower_count").alias("tier")) \
        .agg(F.count(F.lit(1)).alias("posters"))


def tag_uses(posts: DataFrame) -> DataFrame:
    """One row per tag use: the post's ind and category and the tag."""
    return posts.select("ind", "category", F.explode(split_tags("tag_list")).alias("tag"))


def top_tags_by_category(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used tags per category, ranked without ties."""
    uses = tag_uses(posts.where(F.col("category").isNotNull() & F.col("tag_list").isNotNull()))
    counts = uses.groupBy("category", "tag").agg(F.count(F.lit(1)).alias("uses"))
    ranked = top_k_per_group(counts, ["category"], [("uses", "desc", "last"),
                                                    ("tag", "asc", "last")], k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "tag", "uses")


def geo_cell_counts(geo: DataFrame) -> DataFrame:
    """Rows and distinct countries per one-degree latitude/longitude cell."""
    lat, lon = F.col("coordinates")[0], F.col("coordinates")[1]
    valid = geo.where(lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90)
                      & lon.between(-180, 180))
    return valid.groupBy(F.floor(lat).cast("int").alias("cell_lat"),
                         F.floor(lon).cast("int").alias("cell_lon")) \
        .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("country").alias("countries"))


def monthly_posts_trend(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined rows per (category, month) and the running total over months."""
    g = weigh(geo.where(F.col("timestamp").isNotNull())
              .select("ind", F.trunc(F.to_date(utc_wall_clock("timestamp")), "month")
                      .alias("month")),
              ["ind", "month"])
    p = weigh(posts.where(F.col("category").isNotNull()).select("ind", "category"),
              ["ind", "category"])
    counts = weighted_join(p, g).groupBy("category", "month").agg(F.sum(WEIGHT).alias("posts"))
    running = Window.partitionBy("category").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("running_posts", F.sum("posts").over(running))


def poster_activity_span(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Per poster: distinct (ind, timestamp) posts, first and last post time,
    and the exact lower median gap in days between consecutive posts.

    Gaps are computed per (poster, day) with a window, and across days from
    per-day first and last times, so a poster with very many posts is spread
    over as many tasks as it has active days.
    """
    p = posts.where(F.col("poster_name").isNotNull()).select("ind", "poster_name").distinct()
    g = geo.where(F.col("timestamp").isNotNull()).select("ind", "timestamp").distinct()
    triples = materialize(p.join(g, "ind").withColumn("_day", F.to_date("timestamp")))
    seconds = F.unix_micros("timestamp")
    within = Window.partitionBy("poster_name", "_day").orderBy("timestamp", "ind")
    inner_gaps = triples.withColumn("_gap", seconds - F.lag(seconds).over(within)) \
        .where(F.col("_gap").isNotNull()).select("poster_name", "_gap")
    days = triples.groupBy("poster_name", "_day").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    across = Window.partitionBy("poster_name").orderBy("_day")
    day_gaps = days.withColumn(
        "_gap", F.unix_micros("_first") - F.lag(F.unix_micros("_last")).over(across)) \
        .where(F.col("_gap").isNotNull()).select("poster_name", "_gap")
    gaps = inner_gaps.unionByName(day_gaps)
    medians = exact_lower_quantile(gaps, ["poster_name"], "_gap", 0.5, "_median")
    summary = triples.groupBy("poster_name").agg(
        F.count(F.lit(1)).alias("posts"), F.min("timestamp").alias("first_post"),
        F.max("timestamp").alias("last_post"))
    return summary.join(medians, "poster_name", "left").select(
        "poster_name", "posts", "first_post", "last_post",
        (F.col("_median") / F.lit(86_400_000_000.0)).alias("median_gap_days"))


def signup_to_first_post(geo: DataFrame, users: DataFrame) -> DataFrame:
    """Whole days (rounded down) from each user's sign-up to their first post."""
    first_by_ind = geo.where(F.col("timestamp").isNotNull()).groupBy("ind") \
        .agg(F.min("timestamp").alias("first_post"))
    u = users.where(F.col("date_joined").isNotNull()) \
        .select("ind", "user_name", "date_joined").distinct()
    firsts = u.join(first_by_ind, "ind").groupBy("user_name", "date_joined") \
        .agg(F.min("first_post").alias("first_post"))
    micros = F.unix_micros("first_post") - F.unix_micros("date_joined")
    return firsts.withColumn(
        "days_to_first_post", F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def join_year_cohort_posts(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Joined rows and distinct users per (sign-up year, post year)."""
    g = weigh(geo.where(F.col("timestamp").isNotNull())
              .select("ind", utc_year("timestamp").alias("post_year")), ["ind", "post_year"])
    u = weigh(users.where(F.col("date_joined").isNotNull())
              .select("ind", "user_name", "date_joined",
                      utc_year("date_joined").alias("join_year")),
              ["ind", "user_name", "date_joined", "join_year"])
    joined = weighted_join(weigh(posts.select("ind"), ["ind"]), g, u)
    return joined.groupBy("join_year", "post_year").agg(
        F.sum(WEIGHT).alias("posts"),
        F.count_distinct(F.struct("user_name", "date_joined")).alias("users"))


def poster_country_reach(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Per poster: distinct countries, the country with most joined rows
    (ties to the smallest) and its share of the poster's rows."""
    p = weigh(posts.where(F.col("poster_name").isNotNull()).select("ind", "poster_name"),
              ["ind", "poster_name"])
    g = weigh(geo.where(F.col("country").isNotNull()).select("ind", "country"),
              ["ind", "country"])
    per_country = weighted_join(p, g).groupBy("poster_name", "country") \
        .agg(F.sum(WEIGHT).alias("rows"))
    order = F.struct((-F.col("rows")).alias("r"), F.col("country").alias("c"))
    return per_country.groupBy("poster_name").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("rows").alias("_total"),
        F.min(F.struct(order.alias("o"), F.col("rows").alias("rows"),
                       F.col("country").alias("country"))).alias("_top")) \
        .select("poster_name", "countries", F.col("_top.country").alias("top_country"),
                (F.col("_top.rows") / F.col("_total")).alias("top_share"))


def follower_growth_by_poster(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """First and last recorded follower count per poster, over distinct
    (poster_name, timestamp, follower_count) observations (ties at one time
    go to the larger count); posters with at least two observations."""
    p = posts.where(F.col("poster_name").isNotNull() & F.col("follower_count").isNotNull()) \
        .select("ind", "poster_name", "follower_count").distinct()
    g = geo.where(F.col("timestamp").isNotNull()).select("ind", "timestamp").distinct()
    obs = p.join(g, "ind").select("poster_name", "timestamp", "follower_count").distinct()
    first = F.min(F.struct(F.col("timestamp").alias("t"),
                           (-F.col("follower_count").cast("bigint")).alias("n"),
                           F.col("follower_count").alias("c")))
    last = F.max(F.struct(F.col("timestamp").alias("t"), F.col("follower_count").alias("c")))
    agg = obs.groupBy("poster_name").agg(first.alias("_first"), last.alias("_last"),
                                          F.count(F.lit(1)).alias("observations"))
    return agg.where(F.col("observations") >= 2).select(
        "poster_name", F.col("_first.c").alias("first_count"),
        F.col("_last.c").alias("last_count"),
        (F.col("_last.c").cast("bigint") - F.col("_first.c").cast("bigint")).alias("change"),
        "observations")


def enriched_events(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """The three clean tables inner-joined on ind (a x b x c rows per ind):
    every clean column once, geo's timestamp as post_time, plus post_year."""
    return spread_join(posts, geo.withColumnRenamed("timestamp", "post_time"), users).select(
        "ind", "unique_id", "title", "description", "follower_count", "poster_name",
        "tag_list", "is_image_or_video", "image_src", "save_location", "category",
        "country", "coordinates", "post_time", "user_name", "age", "date_joined",
        utc_year("post_time").alias("post_year"))


def posting_hour_profile(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined rows per country, ISO weekday (1 = Monday) and hour of the UTC
    post time; rows without a post time are left out."""
    utc = utc_wall_clock("timestamp")
    g = geo.where(F.col("timestamp").isNotNull()).select(
        "ind", "country",
        ((F.dayofweek(utc) + F.lit(5)) % F.lit(7) + F.lit(1)).alias("weekday"),
        F.hour(utc).alias("hour"))
    joined = weighted_join(weigh(posts.select("ind"), ["ind"]),
                           weigh(g, ["ind", "country", "weekday", "hour"]))
    return joined.groupBy("country", "weekday", "hour").agg(F.sum(WEIGHT).alias("posts"))


def poster_category_affinity(posts: DataFrame) -> DataFrame:
    """Per poster (non-NULL name): distinct non-NULL categories, the category
    with most posts (ties to the smallest) and its share of the poster's
    posts with a category."""
    counts = posts.where(F.col("poster_name").isNotNull() & F.col("category").isNotNull()) \
        .groupBy("poster_name", "category").agg(F.count(F.lit(1)).alias("posts"))
    top = F.min(F.struct((-F.col("posts")).alias("n"), F.col("category").alias("c"),
                         F.col("posts").alias("posts")))
    return counts.groupBy("poster_name").agg(
        F.count(F.lit(1)).alias("categories"), F.sum("posts").alias("_total"),
        top.alias("_top")).select(
        "poster_name", "categories", F.col("_top.c").alias("main_category"),
        (F.col("_top.posts") / F.col("_total")).alias("main_share"))


def trending_tags_by_month(posts: DataFrame, geo: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags of each month whose use grew most over the month before.

    Use is counted in distinct events, so repeated sends don't matter. The earliest
    month has nothing to compare with and is left out.
    """
    tags = posts.select("ind", F.explode(split_tags("tag_list")).alias("tag")).distinct()
    month = F.trunc(F.to_date(utc_wall_clock("timestamp")), "month").alias("month")
    months = geo.where(F.col("timestamp").isNotNull()).select("ind", month).distinct()
    uses = materialize(tags.join(months, "ind").groupBy("month", "tag")
                       .agg(F.count("*").alias("uses")))
    before = uses.select(F.add_months("month", 1).alias("month"), "tag",
                         F.col("uses").alias("previous_uses"))
    growing = uses.where(F.col("month") > uses.select(F.min("month")).scalar()) \
        .join(before, ["month", "tag"], "left") \
        .withColumn("previous_uses", F.coalesce("previous_uses", F.lit(0))) \
        .withColumn("growth", F.col("uses") - F.col("previous_uses")).where("growth > 0")
    order = [("growth", "desc", "last"), ("uses", "desc", "last"), ("tag", "asc", "last")]
    return top_k_per_group(growing, ["month"], order, k).select(
        "month", "rank", "tag", "uses", "previous_uses", "growth")


# Runners over a source folder of raw tables ---------------------------------

def run_category_counts_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return category_counts_by_country(posts, geo)


def run_top3_categories_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return top3_categories_by_country(posts, geo)


def run_top_poster_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return top_poster_by_category(posts)


def run_media_mix_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return media_mix_by_category(posts)


def run_posts_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return posts_by_country_year(posts, geo)


def run_category_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return category_share_by_year(posts, geo)


def run_users_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, users = load_clean(spark, source_dir)
    return users_by_age_group(posts, users)


def run_age_group_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, users = load_clean(spark, source_dir)
    return age_group_mix_by_country(posts, geo, users)


def run_median_followers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return median_followers_by_country(posts, geo)


def run_follower_tiers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return follower_tiers_by_country(posts, geo)


def run_top_tags_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return top_tags_by_category(posts)


def run_geo_cell_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, geo, _ = load_clean(spark, source_dir)
    return geo_cell_counts(geo)


def run_monthly_posts_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return monthly_posts_trend(posts, geo)


def run_poster_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return poster_activity_span(posts, geo)


def run_signup_to_first_post(spark: SparkSession, source_dir: str) -> DataFrame:
    _, geo, users = load_clean(spark, source_dir)
    return signup_to_first_post(geo, users)


def run_join_year_cohort_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, users = load_clean(spark, source_dir)
    return join_year_cohort_posts(posts, geo, users)


def run_poster_country_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return poster_country_reach(posts, geo)


def run_follower_growth_by_poster(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return follower_growth_by_poster(posts, geo)


def run_enriched_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the enriched events table, store it under the checkpoint root
    and return the stored table."""
    posts, geo, users = load_clean(spark, source_dir)
    target = f"{new_work_folder(spark, 'enriched-events')}/enriched_events"
    return store_table(enriched_events(posts, geo, users), target)


def run_posting_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return posting_hour_profile(posts, geo)


def run_poster_category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, _ = load_clean(spark, source_dir)
    return poster_category_affinity(posts)


def run_trending_tags_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return trending_tags_by_month(posts, geo)
