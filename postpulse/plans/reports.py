"""The nine core reports over clean posts, locations and users.

Posts join locations or users on ``ind`` with multiplicity (m posts and n
locations of one ``ind`` count as m x n rows); every join here goes through
:mod:`postpulse.operators.weighted` or joins distinct rows, so repeated sends
never multiply the shuffled data. Ties are broken deterministically: the
smallest category or poster name wins, NULL last.

Each report is a function of clean DataFrames; ``run_<report>(spark,
source_dir)`` reads and cleans the raw tables of a source folder first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.rules import age_group, utc_year
from postpulse.operators.cleaning import clean_geo, clean_posts, clean_users
from postpulse.operators.quantiles import approx_lower_quantile
from postpulse.operators.ranking import best_per_group, rows_at_max
from postpulse.operators.weighted import WEIGHT, weigh, weighted_join
from postpulse.session import materialize
from postpulse.sources.tables import read_raw

#: First and last post year counted by ``top_category_by_year``.
YEAR_RANGE = (2018, 2022)

#: Sketch accuracy of the medians: rank error below 1/100,000 of the group.
MEDIAN_ACCURACY = 100_000

_TOP_CATEGORY = [("category_count", "desc", "last"), ("category", "asc", "last")]
_TOP_FOLLOWERS = [("follower_count", "desc", "last"), ("poster_name", "asc", "last")]

# What makes a follower count of a user distinct in the medians.
_AGELESS_TUPLE = ["user_name", "date_joined", "follower_count"]
_FOLLOWER_TUPLE = [*_AGELESS_TUPLE, "age_group"]


def load_clean(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean posts, locations and users of a source folder (lazy)."""
    return (clean_posts(read_raw(spark, source_dir, "pin")),
            clean_geo(read_raw(spark, source_dir, "geo")),
            clean_users(read_raw(spark, source_dir, "user")))


def with_age_group(users: DataFrame) -> DataFrame:
    return users.withColumn("age_group", age_group("age"))


def category_counts(posts: DataFrame, other: DataFrame, by: list[str]) -> DataFrame:
    """Per (``by``, category): ``post_rows`` joined rows and ``category_count``
    non-NULL category values, over posts joined with ``other`` on ind."""
    joined = weighted_join(weigh(posts, ["ind", "category"]), weigh(other, ["ind", *by]))
    return joined.groupBy(*by, "category").agg(
        F.sum(WEIGHT).alias("post_rows"),
        F.sum(F.when(F.col("category").isNotNull(), F.col(WEIGHT)).otherwise(F.lit(0)))
        .cast("bigint").alias("category_count"))


def most_posted(counts: DataFrame, by: str) -> DataFrame:
    """The category with the highest ``category_count`` for each value of ``by``."""
    return best_per_group(counts, [by], _TOP_CATEGORY, ["category", "category_count"])


def top_category_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Most posted category in each country (country text compared exactly)."""
    counts = category_counts(posts, geo.select("ind", "country"), ["country"])
    return most_posted(counts, "country")


def top_category_by_year(posts: DataFrame, geo: DataFrame,
                         years: tuple[int, int] = YEAR_RANGE) -> DataFrame:
    """Most posted category in each post year within ``years`` (inclusive)."""
    low, high = years

    def new_year(year: int):
        return F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                                F.lit("UTC"))

    dated = (geo.where((F.col("timestamp") >= new_year(low))
                       & (F.col("timestamp") < new_year(high + 1)))
             .select("ind", utc_year("timestamp").alias("post_year")))
    counts = category_counts(posts, dated, ["post_year"])
    return most_posted(counts, "post_year")


def top_poster_by_country(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Most followed poster in each country, from the names and counts on the posts.

    The best post of each ind is found before the join (the best joined row
    of a country is the best of its inds' best posts), so the join moves one
    row per ind and location variant.
    """
    best_post = best_per_group(posts.select("ind", "poster_name", "follower_count"), ["ind"],
                               _TOP_FOLLOWERS, ["poster_name", "follower_count"])
    places = geo.select("ind", "country").distinct()
    joined = best_post.join(places, "ind")
    return best_per_group(joined, ["country"], _TOP_FOLLOWERS, ["poster_name", "follower_count"])


def country_of_top_poster(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Rows of :func:`top_poster_by_country` at the overall maximum follower count."""
    return rows_at_max(top_poster_by_country(posts, geo), "follower_count")


def top_category_by_age_group(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Most posted category in each age group of the posting users."""
    grouped = with_age_group(users).select("ind", "age_group")
    counts = category_counts(posts, grouped, ["age_group"])
    return most_posted(counts, "age_group")


def _poster_user_tuples(posts: DataFrame, users: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` tuples over posts joined with users on ind."""
    p = posts.select("ind", "follower_count").distinct()
    user_cols = [c for c in columns if c != "follower_count"]
    u = with_age_group(users).select("ind", *user_cols).distinct()
    return p.join(u, "ind").select(*columns).distinct()


def _median_followers(tuples: DataFrame, by: list[str], accuracy: int) -> DataFrame:
    """Lower median follower count of ``tuples`` by age group, sign-up year
    (named post_year) or both."""
    return (tuples.withColumn("post_year", utc_year("date_joined")).groupBy(*by)
            .agg(approx_lower_quantile("follower_count", 0.5, accuracy)
                 .alias("median_follower_count"))
            .orderBy(*[F.col(column).asc_nulls_first() for column in by]))


def median_followers_by_age_group(posts: DataFrame, users: DataFrame,
                                  accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Lower median follower count per age group over distinct
    (user_name, date_joined, age_group, follower_count) tuples."""
    tuples = _poster_user_tuples(posts, users, _FOLLOWER_TUPLE)
    return _median_followers(tuples, ["age_group"], accuracy)


def users_joined_by_year(users: DataFrame) -> DataFrame:
    """Distinct (user_name, age, date_joined) per sign-up year (named post_year)."""
    return (users.select("user_name", "age", "date_joined").distinct()
            .groupBy(utc_year("date_joined").alias("post_year"))
            .agg(F.count(F.lit(1)).alias("number_users_joined"))
            .orderBy(F.col("post_year").asc_nulls_first()))


def median_followers_by_join_year(posts: DataFrame, users: DataFrame,
                                  accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Lower median follower count of posting users per sign-up year."""
    tuples = _poster_user_tuples(posts, users, _AGELESS_TUPLE)
    return _median_followers(tuples, ["post_year"], accuracy)


def median_followers_by_join_year_age_group(posts: DataFrame, users: DataFrame,
                                            accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Lower median follower count per sign-up year and age group."""
    tuples = _poster_user_tuples(posts, users, _FOLLOWER_TUPLE)
    return _median_followers(tuples, ["post_year", "age_group"], accuracy)


def all_reports(posts: DataFrame, geo: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """The nine reports by name.

    Three joined and reduced tables serve several reports each and are stored
    first: category counts per country and year, the top poster of each country,
    and the distinct follower counts of the users.
    """
    places = geo.select("ind", "country", utc_year("timestamp").alias("post_year"))
    shared = [category_counts(posts, places, ["country", "post_year"]),
              top_poster_by_country(posts, geo),
              _poster_user_tuples(posts, users, _FOLLOWER_TUPLE)]
    with ThreadPoolExecutor(len(shared)) as pool:
        by_place, top_posters, followers = pool.map(materialize, shared)

    def most_posted_by(column: str, counts: DataFrame) -> DataFrame:
        return most_posted(counts.groupBy(column, "category").agg(
            F.sum("category_count").alias("category_count")), column)

    return {
        "top_category_by_country": most_posted_by("country", by_place),
        "top_category_by_year": most_posted_by(
            "post_year", by_place.where(F.col("post_year").between(*YEAR_RANGE))),
        "top_poster_by_country": top_posters,
        "country_of_top_poster": rows_at_max(top_posters, "follower_count"),
        "top_category_by_age_group": top_category_by_age_group(posts, users),
        "median_followers_by_age_group":
            _median_followers(followers, ["age_group"], MEDIAN_ACCURACY),
        "users_joined_by_year": users_joined_by_year(users),
        "median_followers_by_join_year": _median_followers(
            followers.select(_AGELESS_TUPLE).distinct(), ["post_year"], MEDIAN_ACCURACY),
        "median_followers_by_join_year_age_group":
            _median_followers(followers, ["post_year", "age_group"], MEDIAN_ACCURACY),
    }


# Runners over a source folder of raw tables ---------------------------------

def run_top_category_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return top_category_by_country(posts, geo)


def run_top_category_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return top_category_by_year(posts, geo)


def run_top_poster_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return top_poster_by_country(posts, geo)


def run_country_of_top_poster(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, geo, _ = load_clean(spark, source_dir)
    return country_of_top_poster(posts, geo)


def run_top_category_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, users = load_clean(spark, source_dir)
    return top_category_by_age_group(posts, users)


def run_median_followers_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, users = load_clean(spark, source_dir)
    return median_followers_by_age_group(posts, users)


def run_users_joined_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, users = load_clean(spark, source_dir)
    return users_joined_by_year(users)


def run_median_followers_by_join_year(spark: SparkSession, source_dir: str) -> DataFrame:
    posts, _, users = load_clean(spark, source_dir)
    return median_followers_by_join_year(posts, users)


def run_median_followers_by_join_year_age_group(spark: SparkSession,
                                                source_dir: str) -> DataFrame:
    posts, _, users = load_clean(spark, source_dir)
    return median_followers_by_join_year_age_group(posts, users)


def run_clean_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_posts(read_raw(spark, source_dir, "pin"))


def run_clean_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_geo(read_raw(spark, source_dir, "geo"))


def run_clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_users(read_raw(spark, source_dir, "user"))
