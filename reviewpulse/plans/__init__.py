"""The reports, one module per subject.

Each report is a function of DataFrames: ``reviews`` is the stored review
table shape (one row per review with ``derived_rating``, as returned by
``operators.dedup.rated_reviews``) and ``apps`` is one catalog row per app
(``operators.dedup.current_listings``).  Beside most reports sits a DuckDB
SQL text stating the same result over the raw source tables; the tests run
both and compare.
"""
