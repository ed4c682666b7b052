"""Shared pieces of the SQL that states what the reports return.

The SQL runs in DuckDB over views named after the tables; the tests compare
each report with it.  These fragments spell out the same id and date rules
the Spark code applies.
"""

# Listings rows with an all-digit id, the id read as bigint.
VALID_LISTINGS = (
    "(SELECT TRY_CAST(id AS BIGINT) AS listing_id, * EXCLUDE (id) FROM listings "
    "WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL)"
)


def real_day(col: str) -> str:
    """Condition: ``col`` is a real calendar day written yyyy-MM-dd."""
    return (f"(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND TRY_STRPTIME({col}, '%Y-%m-%d') IS NOT NULL)")


def month_of(col: str) -> str:
    return f"(CASE WHEN {real_day(col)} THEN substr({col}, 1, 7) END)"


def year_of(col: str) -> str:
    return f"(CASE WHEN {real_day(col)} THEN CAST(substr({col}, 1, 4) AS BIGINT) END)"


def month_no_of(col: str) -> str:
    return f"(CASE WHEN {real_day(col)} THEN CAST(substr({col}, 6, 2) AS INTEGER) END)"


# Latest listings row per valid id; ties go to the largest listing_url, then scrape_id.
LATEST_LISTINGS = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id "
    "ORDER BY coalesce(last_scraped, '') DESC, listing_url DESC, scrape_id DESC) AS rn FROM "
    + VALID_LISTINGS + ") WHERE rn = 1)"
)
