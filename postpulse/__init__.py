"""Post analytics on Spark.

Cleans social-post records (posts, post locations, posting users) in batch and
as Structured Streaming queries with one shared set of column rules, and
computes reports on categories, posters, follower counts and sign-ups.

Subpackages:

* ``functions``  -- Column -> Column rules (sentinels, follower counts, age groups, tags).
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaners, weighted joins,
  top-per-group, exact quantiles, connected components, sampling, paging).
* ``sources``    -- tables, JSON topic folders, CSV, JDBC and message envelopes.
* ``plans``      -- the reports and the batch jobs built from the operators.
* ``streaming``  -- stream decoding, ingestion and stateful stream jobs.
"""

__version__ = "0.1.0"
