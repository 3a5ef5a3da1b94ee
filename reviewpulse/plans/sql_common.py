"""Shared pieces of the DuckDB reference SQL.

The reference SQL reads the raw source tables registered as views under
their own names (app_reviews, app_catalog, review_import_rows,
app_releases) and states each report's result independently of the Spark
code, so tests can compare the two.
"""

def is_nan(expr: str) -> str:
    """NaN test that does not trust column statistics (which omit NaN)."""
    return f"(lower(CAST({expr} AS VARCHAR)) LIKE '%nan')"


# Latest version of each review, NaN polarity made NULL, with stars.
RATED_CTE = """
latest AS (
    SELECT * FROM app_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
rated AS (
    SELECT review_id, app_name, translated_review, sentiment,
           CASE WHEN (lower(CAST(sentiment_polarity AS VARCHAR)) LIKE '%nan') THEN NULL ELSE sentiment_polarity END AS sentiment_polarity,
           sentiment_subjectivity, review_date, loaded_at,
           CASE WHEN (lower(CAST(sentiment_polarity AS VARCHAR)) LIKE '%nan') OR sentiment_polarity IS NULL THEN 1
                WHEN sentiment_polarity >= 0.5 THEN 5
                WHEN sentiment_polarity >= 0.1 THEN 4
                WHEN sentiment_polarity >= -0.1 THEN 3
                WHEN sentiment_polarity >= -0.5 THEN 2
                ELSE 1 END AS derived_rating
    FROM latest
)"""

# One catalog row per app name.
APPS_CTE = """
apps AS (
    SELECT * FROM app_catalog WHERE app_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY
        reviews_count DESC NULLS LAST, category ASC NULLS LAST, type ASC NULLS LAST,
        last_updated DESC NULLS LAST, rating DESC NULLS LAST, installs ASC NULLS LAST,
        price ASC NULLS LAST, content_rating ASC NULLS LAST, genres ASC NULLS LAST,
        current_version ASC NULLS LAST, android_ver ASC NULLS LAST) = 1
)"""

# Aggregate snippets over a relation holding derived_rating.
N = "CAST(count(*) AS BIGINT)"
P = "CAST(count_if(derived_rating = 5) AS BIGINT)"
PAS = "CAST(count_if(derived_rating IN (3, 4)) AS BIGINT)"
D = "CAST(count_if(derived_rating IN (1, 2)) AS BIGINT)"
NPS = ("(round(100e0 * (count_if(derived_rating = 5) - count_if(derived_rating IN (1, 2)))"
       " / count(*), 1) + 0e0)")


def share(cond: str) -> str:
    """Rounded percentage share of rows meeting ``cond``."""
    return f"(round(100e0 * count_if({cond}) / count(*), 1) + 0e0)"


def exact_mean(expr: str, places: int) -> str:
    """Mean of a double column, rounded half away from zero, computed exactly.

    Each value is taken at its shortest decimal spelling and summed as a
    DECIMAL(38, 18); the sum is turned into an integer count of 1e-18 units
    and divided with integer arithmetic, so no floating-point sum order can
    move a rounded half.
    """
    units = (f"CAST(replace(CAST(sum(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR), '.', '')"
             f" AS HUGEINT)")
    den = f"(CAST(count({expr}) AS HUGEINT) * CAST({10 ** (18 - places)} AS HUGEINT))"
    q = f"((2 * abs({units}) + {den}) // (2 * {den}))"
    return f"(CASE WHEN count({expr}) > 0 THEN sign({units}) * CAST({q} AS DOUBLE) / 1e{places} + 0e0 END)"


AVG_POLARITY = exact_mean("sentiment_polarity", 3)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
