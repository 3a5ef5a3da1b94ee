"""reviewpulse: Net Promoter Score analytics for app-store reviews on Apache Spark.

The library turns each review's sentiment polarity into a 1-5 star rating,
sorts the stars into Promoter / Passive / Detractor buckets and reports Net
Promoter Scores (percentage of promoters minus percentage of detractors) by
app, category, price type, month, quarter and more.  Every report is a plain
function from DataFrames to a DataFrame built from native Spark expressions,
so Catalyst prunes columns, pushes filters into the Parquet scan and
aggregates partially before each shuffle.

Layout:

* ``sources``   - readers for the review, catalog, import and release tables,
                  CSV loaders and the stored-table writers.
* ``functions`` - column expressions: star bands, buckets, tiers, periods,
                  number formatting and text parsing.
* ``operators`` - reusable DataFrame steps: latest-version dedup, the
                  additive ``tally`` aggregate, ranking and top-k helpers,
                  sketches and resampling.
* ``plans``     - the reports themselves, one module per subject.
* ``streaming`` - Structured Streaming ingest and running tallies.
* ``jobs``      - one entry point per report taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
