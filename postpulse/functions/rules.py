"""Column rules shared by batch and streaming cleaning and by the reports.

Every rule is a built-in Spark expression, so it runs inside whole-stage code
generation on the executors; none needs Python at run time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sentinel values that mean "missing" in raw posts: column -> SQL LIKE
#: pattern matched case-sensitively against the whole value ('%' is the only
#: wildcard used; the dot in 'Image src error.' is a literal dot).
POST_SENTINELS = {
    "description": "No description available%",
    "follower_count": "User Info Error",
    "image_src": "Image src error.",
    "poster_name": "User Info Error",
    "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "title": "No Title Data Available",
}

#: Text removed from every position of save_location.
SAVE_LOCATION_PREFIX = "Local save in "

#: Format of timestamps in raw records.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

#: Age groups: label, lowest age, highest age (inclusive; None = no upper end).
#: Ages outside every range (under 18) and NULL ages get a NULL group.
AGE_GROUPS = [
    ("18-24", 18, 24),
    ("25-35", 25, 35),
    ("36-50", 36, 50),
    ("50+", 51, None),
]

#: Follower tiers: label, lowest count, highest count (inclusive; None = no end).
FOLLOWER_TIERS = [
    ("under_1k", None, 999),
    ("1k_100k", 1_000, 99_999),
    ("100k_1m", 100_000, 999_999),
    ("1m_plus", 1_000_000, None),
]

_FOLLOWER_PATTERN = r"^([0-9]+)(\.([0-9]+))?([kM]?)\z"
_INT_MAX = 2_147_483_647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_like(c: Column | str, pattern: str) -> Column:
    """NULL where the value matches the LIKE ``pattern`` (case-sensitive), else the value."""
    c = _col(c)
    return F.when(~c.like(pattern), c)


def sentinel_hit(c: Column | str, pattern: str) -> Column:
    """True where the value matches the sentinel pattern (NULL values give false)."""
    return F.coalesce(_col(c).like(pattern), F.lit(False))


def parse_follower_count(c: Column | str) -> Column:
    """Follower text to a 32-bit integer.

    Accepts digits with an optional fraction and an optional lower-case ``k``
    (x 1,000) or upper-case ``M`` (x 1,000,000) and rounds the product down;
    ``1.5k`` is 1500 and ``25k`` is 25000. Any other text, NULL and results
    above 2147483647 give NULL. The arithmetic is exact: with a multiplier of
    10^s only the first s fraction digits can reach the integer part, so the
    result is ``whole * 10^s + first s fraction digits``.
    """
    c = _col(c)
    whole = F.regexp_extract(c, _FOLLOWER_PATTERN, 1)
    fraction = F.regexp_extract(c, _FOLLOWER_PATTERN, 3)
    suffix = F.regexp_extract(c, _FOLLOWER_PATTERN, 4)
    scale = F.when(suffix == "k", F.lit(3)).when(suffix == "M", F.lit(6)).otherwise(F.lit(0))
    multiplier = F.when(suffix == "k", F.lit(1_000)).when(suffix == "M", F.lit(1_000_000)) \
        .otherwise(F.lit(1)).cast("bigint")
    kept_fraction = F.substring(F.rpad(fraction, 6, "0"), 1, scale)
    value = F.try_add(
        F.try_multiply(whole.try_cast("bigint"), multiplier),
        F.when(scale > 0, kept_fraction.try_cast("bigint")).otherwise(F.lit(0).cast("bigint")),
    )
    matched = c.rlike(_FOLLOWER_PATTERN)
    return F.when(matched & (value <= F.lit(_INT_MAX)), value.cast("int"))


def remove_text(c: Column | str, text: str) -> Column:
    """Remove every occurrence of the literal ``text``."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def pair_coordinates(latitude: Column | str, longitude: Column | str) -> Column:
    """``[latitude, longitude]`` as doubles; the array is never NULL, its elements may be."""
    return F.array(_col(latitude).cast("double"), _col(longitude).cast("double"))


def parse_timestamp(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text in ``fmt``, read as UTC, to a timestamp; NULL, empty or impossible
    text gives NULL. The result does not depend on the session time zone."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("+0000")), F.lit(f"{fmt}Z"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall clock of a timestamp, as a timestamp without time zone. Calendar
    fields taken from it (year, month, hour) are UTC fields whatever the session time
    zone is, also in an hour that daylight saving skips there."""
    since_1970 = F.make_dt_interval(secs=_col(ts).cast("decimal(18,6)"))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_1970


def join_names(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, skipping NULL parts; never NULL."""
    return F.concat_ws(" ", _col(first), _col(last))


def parse_whole_number(c: Column | str) -> Column:
    """Text holding a whole number, with optional surrounding white space, to an int.

    Empty, non-numeric and out-of-range text and NULL give NULL.
    """
    digits = F.regexp_extract(_col(c), r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def _range_label(c: Column, ranges) -> Column:
    expr = None
    for label, low, high in ranges:
        if low is None:
            cond = c <= high
        elif high is None:
            cond = c >= low
        else:
            cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_group(age: Column | str) -> Column:
    """Age bucket label per :data:`AGE_GROUPS`; NULL for under 18 or NULL age."""
    return _range_label(_col(age), AGE_GROUPS)


def follower_tier(count: Column | str) -> Column:
    """Follower tier label per :data:`FOLLOWER_TIERS`; NULL for a NULL count."""
    return _range_label(_col(count), FOLLOWER_TIERS)


def split_tags(tag_list: Column | str) -> Column:
    """The tags of a comma-separated list: pieces trimmed of white space,
    lower-cased, empty pieces dropped, repeats kept. NULL list gives NULL."""
    pieces = F.split(_col(tag_list), ",")
    cleaned = F.transform(
        pieces, lambda t: F.lower(F.regexp_replace(t, r"^\s+|\s+$", "")))
    return F.filter(cleaned, lambda t: t != "")


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_wall_clock(ts))


def pair_coordinates_udf():
    """:func:`pair_coordinates` as a Python function of whole Arrow batches.

    Kept for callers that register Python functions; the built-in
    :func:`pair_coordinates` is the fast path and gives the same values.
    The function is defined here so that it travels to the Python workers
    with the task, without the package installed on the executors.
    """
    def pair(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        rows = len(latitude)
        values = pa.concat_arrays([latitude.cast(pa.float64()), longitude.cast(pa.float64())])
        in_pairs = np.arange(2 * rows).reshape(2, rows).T.ravel()
        starts = pa.array(np.arange(0, 2 * rows + 1, 2), pa.int32())
        return pa.ListArray.from_arrays(starts, values.take(pa.array(in_pairs)))

    return F.arrow_udf(pair, "array<double>")
