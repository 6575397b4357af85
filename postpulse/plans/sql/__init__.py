"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` is one query over the cleaned tables defined in
``clean_tables.sql``; :func:`reference_sql` puts the two together into one
statement over the raw tables ``pin_posts``, ``geo_points``,
``user_records`` and ``stream_messages``. A query whose file starts with
``-- source: stream`` sees the cleaned tables built from the decoded stream
messages instead (``stream_tables.sql``), with each clean row carrying its
message's ``sequence_number`` and ``arrival``. One that starts with
``-- source: both`` sees the landed tables under their names and the streamed ones
as ``streamed_posts``, ``streamed_geo`` and ``streamed_users``. The tests compare each Spark
job with its reference query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PRELUDES = {"clean_tables", "stream_tables"}
_STREAM_MARK = "-- source: stream"
_BOTH_MARK = "-- source: both"
_RAW_TABLES = {"pin_posts": "stream_pin", "geo_points": "stream_geo",
               "user_records": "stream_user"}

#: The nine core reports, in the order the batch job stores them.
CORE_REPORTS = [
    "top_category_by_country", "top_category_by_year", "top_poster_by_country",
    "country_of_top_poster", "top_category_by_age_group", "median_followers_by_age_group",
    "users_joined_by_year", "median_followers_by_join_year",
    "median_followers_by_join_year_age_group",
]


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PRELUDES)


def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _prelude(stream: bool) -> str:
    clean = (_HERE / "clean_tables.sql").read_text()
    if not stream:
        return clean.replace("/*meta*/", "")
    clean = clean.replace("/*meta*/", "sequence_number, arrival,")
    for raw, decoded in _RAW_TABLES.items():
        clean = clean.replace(f"FROM {raw}\n", f"FROM {decoded}\n")
    return (_HERE / "stream_tables.sql").read_text() + clean


def _both_preludes() -> str:
    streamed = _prelude(stream=True)
    for name in ("clean_posts", "clean_geo", "clean_users", "user_groups"):
        streamed = streamed.replace(name, f"streamed_{name.removeprefix('clean_')}")
    return f"{streamed},\n{_prelude(stream=False)}"


def reference_sql(name: str) -> str:
    """One DuckDB statement computing ``name`` from the raw tables."""
    body = _body(name)
    prelude = _both_preludes() if body.startswith(_BOTH_MARK) \
        else _prelude(body.startswith(_STREAM_MARK))
    return f"WITH {prelude}\nSELECT * FROM (\n{body}\n) AS result"


def report_counts_sql(stream: bool, with_clean_tables: bool, label: str) -> str:
    """Row counts of the nine core reports (and optionally the three clean
    tables), as (``label``, row_count) rows, over raw or stream-decoded input."""
    parts = []
    if with_clean_tables:
        parts += [f"SELECT '{t}' AS {label}, COUNT(*) AS row_count FROM {t}"
                  for t in ("clean_posts", "clean_geo", "clean_users")]
    parts += [f"SELECT '{r}' AS {label}, COUNT(*) AS row_count FROM (\n{_body(r)}\n)"
              for r in CORE_REPORTS]
    return f"WITH {_prelude(stream)}\n" + "\nUNION ALL\n".join(parts)
