"""Hand-worked cases: dirty values, boundaries, ties, NULL groups and the
nine reports over a small fixture (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.functions.rules import (
    age_group,
    join_names,
    pair_coordinates,
    parse_follower_count,
    parse_timestamp,
    parse_whole_number,
    remove_text,
    split_tags,
    utc_wall_clock,
)
from postpulse.operators.cleaning import clean_posts
from postpulse.plans import reports
from postpulse.schemas import CLEAN_GEO, CLEAN_POSTS, CLEAN_USERS, RAW_POSTS


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_follower_counts(spark):
    got = _values(spark, ["0", "613", "25k", "2M", "1.5k", "2000.0k", "0.5", "1.2345678M",
                          "User Info Error", "", "5K", "3000M", "2MK", " 7", "1.k", ".5k", None],
                  parse_follower_count)
    assert got == [0, 613, 25000, 2000000, 1500, 2000000, 0, 1234567,
                   None, None, None, None, None, None, None, None, None]


def test_int_overflow_boundary(spark):
    got = _values(spark, ["2147483647", "2147483648", "2147483.647k", "2147.483648M",
                          "99999999999999999999999"], parse_follower_count)
    assert got == [2147483647, None, 2147483647, None, None]


def test_ages(spark):
    got = _values(spark, ["43", " 22", "17 ", "unknown", "", None, "99999999999", "+5", "4.0"],
                  parse_whole_number)
    assert got == [43, 22, 17, None, None, None, None, 5, None]
    groups = _values(spark, [17, 18, 24, 25, 35, 36, 50, 51, None], age_group, "int")
    assert groups == [None, "18-24", "18-24", "25-35", "25-35", "36-50", "36-50", "50+", None]


def test_text_rules(spark):
    assert _values(spark, ["Local save in /a/Local save in b", None],
                   lambda c: remove_text(c, "Local save in ")) == ["/a/b", None]
    assert _values(spark, ["2020-02-30 00:00:00", "junk", "", "0000-00-00 00:00:00",
                           "2020-01-02 03:04:05"], parse_timestamp) == \
        [None, None, None, None, dt.datetime(2020, 1, 2, 3, 4, 5)]
    assert _values(spark, [" Rye ,rye,, BAKING ", None], split_tags) == \
        [["rye", "rye", "baking"], None]


def test_names_and_coordinates(spark):
    df = spark.createDataFrame([("Ann", None), (None, None), ("Ann", "Lee")],
                               "first_name string, last_name string")
    assert [r[0] for r in df.select(join_names("first_name", "last_name")).collect()] == \
        ["Ann", "", "Ann Lee"]
    df = spark.createDataFrame([(None, 1.0)], "lat double, lon double")
    assert df.select(pair_coordinates("lat", "lon")).first()[0] == [None, 1.0]


def test_post_sentinels_are_exact_and_case_sensitive(spark):
    rows = [(1, "u", "No Title Data Available", "No description available yet", "User Info Error",
             "User Info Error", "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e", "image", "Image src error.",
             1, "Local save in /x", "art"),
            (2, "u", "no title data available", "", "Ann", "10k", "", "video",
             "Image src errors", 0, "/y", None)]
    got = clean_posts(spark.createDataFrame(rows, RAW_POSTS)).orderBy("ind").collect()
    assert got[0].title is None and got[0].description is None and got[0].poster_name is None
    assert got[0].follower_count is None and got[0].tag_list is None and got[0].image_src is None
    assert got[0].save_location == "/x"
    assert got[1].title == "no title data available" and got[1].description == ""
    assert got[1].image_src == "Image src errors" and got[1].tag_list == ""
    assert got[1].follower_count == 10000


# The report fixture: clean values, split into posts, geo and users by ind.
FIXTURE = [
    (1, "art", "ann", 3000, "AA", "2018-01-01 00:00:00", "Ann A", 18, "2015-03-01 00:00:00"),
    (2, "art", "ann", 3000, "AA", "2018-06-01 00:00:00", "Ann A", 18, "2015-03-01 00:00:00"),
    (3, "diy", "bob", 1000, "AA", "2017-12-31 23:59:59", "Bob B", 24, "2015-07-01 00:00:00"),
    (4, "diy", "cy", 2000000, "BB", "2022-12-31 23:59:59", "Cy C", 25, "2016-01-01 00:00:00"),
    (5, "art", "dee", 2000000, "BB", "2022-01-01 00:00:00", "Dee D", 35, "2016-02-01 00:00:00"),
    (6, "travel", "eve", 2000000, "CC", "2023-01-01 00:00:00", "Eve E", 36, "2021-01-01 00:00:00"),
    (7, None, "fay", 40, "CC", "2020-05-05 00:00:00", "Fay F", 50, "2021-06-01 00:00:00"),
    (8, None, None, None, "DD", "2020-06-06 00:00:00", "Gus G", 51, "2014-01-01 00:00:00"),
    (9, "diy", "hal", 7, "AA", "2019-01-01 00:00:00", "Hal H", 17, "2015-09-09 00:00:00"),
]


@pytest.fixture(scope="module")
def fixture_tables(spark):
    def ts(s):
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    posts = spark.createDataFrame(
        [(r[0], None, None, None, r[3], r[2], None, None, None, None, r[1]) for r in FIXTURE],
        CLEAN_POSTS)
    geo = spark.createDataFrame([(r[0], r[4], [0.0, 0.0], ts(r[5])) for r in FIXTURE], CLEAN_GEO)
    users = spark.createDataFrame([(r[0], r[6], r[7], ts(r[8])) for r in FIXTURE], CLEAN_USERS)
    return posts, geo, users


EXPECTED = {
    "top_category_by_country": [("AA", "art", 2), ("BB", "art", 1), ("CC", "travel", 1),
                                ("DD", None, 0)],
    "top_category_by_year": [(2018, "art", 2), (2019, "diy", 1), (2020, None, 0),
                             (2022, "art", 1)],
    "top_poster_by_country": [("AA", "ann", 3000), ("BB", "cy", 2000000),
                              ("CC", "eve", 2000000), ("DD", None, None)],
    "country_of_top_poster": [("BB", "cy", 2000000), ("CC", "eve", 2000000)],
    "top_category_by_age_group": [(None, "diy", 1), ("18-24", "art", 2), ("25-35", "art", 1),
                                  ("36-50", "travel", 1), ("50+", None, 0)],
    "median_followers_by_age_group": [(None, 7), ("18-24", 1000), ("25-35", 2000000),
                                      ("36-50", 40), ("50+", None)],
    "users_joined_by_year": [(2014, 1), (2015, 3), (2016, 2), (2021, 2)],
    "median_followers_by_join_year": [(2014, None), (2015, 1000), (2016, 2000000), (2021, 40)],
    "median_followers_by_join_year_age_group": [
        (2014, "50+", None), (2015, None, 7), (2015, "18-24", 1000), (2016, "25-35", 2000000),
        (2021, "36-50", 40)],
}

ORDERED = {"median_followers_by_age_group", "users_joined_by_year",
           "median_followers_by_join_year", "median_followers_by_join_year_age_group"}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_fixture_reports(fixture_tables, name):
    got = [tuple(r) for r in reports.all_reports(*fixture_tables)[name].collect()]
    if name in ORDERED:
        assert got == EXPECTED[name]
    else:
        assert sorted(got, key=repr) == sorted(EXPECTED[name], key=repr)


def test_repeated_keys_multiply(spark, fixture_tables):
    posts, geo, users = fixture_tables
    doubled = [df.unionByName(df) for df in (posts, geo, users)]
    base = reports.all_reports(posts, geo, users)
    twice = reports.all_reports(*doubled)
    for name in ["top_category_by_country", "top_category_by_year", "top_category_by_age_group"]:
        a = sorted((tuple(r)[:-1] + (r[-1] * 4,) for r in base[name].collect()), key=repr)
        b = sorted((tuple(r) for r in twice[name].collect()), key=repr)
        assert a == b
    for name in ["top_poster_by_country", "country_of_top_poster",
                 "median_followers_by_age_group", "users_joined_by_year",
                 "median_followers_by_join_year", "median_followers_by_join_year_age_group"]:
        assert sorted(map(tuple, base[name].collect()), key=repr) == \
            sorted(map(tuple, twice[name].collect()), key=repr)


def test_reports_do_not_depend_on_the_session_time_zone(spark, odd):
    from postpulse.plans import analytics
    from postpulse.plans.reports import load_clean

    def run():
        posts, geo, users = load_clean(spark, odd)
        frames = dict(reports.all_reports(posts, geo, users))
        frames["monthly_posts_trend"] = analytics.monthly_posts_trend(posts, geo)
        frames["posting_hour_profile"] = analytics.posting_hour_profile(posts, geo)
        frames["clean_geo"] = geo.select("ind", "country", F.unix_micros("timestamp"))
        return {name: sorted(map(repr, df.collect())) for name, df in frames.items()}

    in_utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name in in_utc:
        assert in_utc[name] == elsewhere[name], name


def test_hours_that_daylight_saving_skips_stay_utc_hours(spark):
    rows = spark.createDataFrame([("2021-03-14 02:30:00",), ("1969-12-31 23:59:59",)], "at string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        utc = utc_wall_clock(parse_timestamp("at"))
        got = [tuple(row) for row in rows.select(F.year(utc), F.month(utc), F.hour(utc)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(2021, 3, 2), (1969, 12, 23)]
