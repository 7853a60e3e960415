"""Plain-SQL statements of what some jobs return, over the input tables as views of the same names.

They are written for an embedded SQL engine (DuckDB dialect) and serve as
independent statements of the jobs' results in tests.  Jobs whose rules
need JSON validation have no entry here; their tests check them directly.
"""

MANIFEST_AUDIT = """
SELECT dataset,
       count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'partial') AS partial,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(sum(records_valid) AS BIGINT) AS records_valid,
       CAST(sum(records_invalid) AS BIGINT) AS records_invalid,
       max(snapshot_date) FILTER (WHERE status IN ('success', 'partial')) AS last_usable_date,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS avg_seconds
FROM run_manifests
GROUP BY dataset
"""

DRIFT_HISTORY = """
SELECT dataset, field, count(*) AS runs, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM (
    SELECT dataset, run_id, snapshot_date, unnest(list_distinct(unexpected_fields)) AS field
    FROM run_manifests
)
GROUP BY dataset, field
"""

LATEST_USABLE_SNAPSHOT = """
SELECT dataset, layer, run_id, snapshot_date, status, records_valid, records_invalid
FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, layer ORDER BY started_at DESC, run_id DESC) AS rn
    FROM run_manifests
    WHERE status IN ('success', 'partial')
)
WHERE rn = 1
"""

SOURCE_RATINGS = """
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, CAST(movieId AS BIGINT) AS movie_id,
       CAST(rating AS DOUBLE) AS rating, CAST("timestamp" AS BIGINT) AS "timestamp"
FROM rating_log
"""

ORDERED_PAGE_RATINGS = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY "timestamp" NULLS LAST, user_id NULLS LAST,
                                   movie_id NULLS LAST, rating NULLS LAST) AS BIGINT) AS position, *
    FROM ({SOURCE_RATINGS})
)
WHERE position BETWEEN 1 AND 20
"""

MOVIE_RATINGS = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY "timestamp" NULLS LAST, user_id NULLS LAST,
                                   rating NULLS LAST) AS BIGINT) AS position, *
    FROM ({SOURCE_RATINGS})
    WHERE movie_id = 7
)
WHERE position BETWEEN 1 AND 20
"""

PAGED_EXPORT = f"""
SELECT CAST((n - 1) // 2000 AS BIGINT) AS page_no, CAST((n - 1) % 2000 + 1 AS INTEGER) AS position,
       user_id, movie_id, rating, "timestamp"
FROM (
    SELECT row_number() OVER (ORDER BY "timestamp" NULLS LAST, user_id NULLS LAST,
                              movie_id NULLS LAST, rating NULLS LAST) AS n, *
    FROM ({SOURCE_RATINGS})
)
"""

CSV_STAGE_SCAN = """
SELECT CAST(line_no AS BIGINT) AS line_no, TRY_CAST(id AS INTEGER) AS id, original_title, original_language,
       genres, overview, TRY_CAST(release_date AS DATE) AS release_date, TRY_CAST(revenue AS BIGINT) AS revenue
FROM movie_metadata
WHERE (id IS NULL OR (regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL))
  AND (release_date IS NULL OR (regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND TRY_CAST(release_date AS DATE) IS NOT NULL))
  AND (revenue IS NULL OR (regexp_full_match(revenue, '[+-]?[0-9]+') AND TRY_CAST(revenue AS BIGINT) IS NOT NULL))
"""

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in [
        "genre_feed",
        "movie_feed",
        "rating_feed",
        "movie_metadata",
        "rating_log",
        "warehouse_genres",
        "warehouse_movies",
        "warehouse_movie_genres",
        "warehouse_ratings",
        "run_manifests",
    ]
)

# Movies without revenue and genre 40 are deleted with their dependent rows.
CASCADE_DELETE = """
WITH d AS (SELECT id FROM warehouse_movies WHERE revenue IS NULL)
SELECT 'warehouse_genres' AS table_name,
       CAST(count(*) FILTER (WHERE id = 40) AS BIGINT) AS rows_removed,
       CAST(count(*) FILTER (WHERE id <> 40) AS BIGINT) AS rows_after
FROM warehouse_genres
UNION ALL
SELECT 'warehouse_movies',
       CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE revenue IS NOT NULL) AS BIGINT)
FROM warehouse_movies
UNION ALL
SELECT 'warehouse_movie_genres',
       CAST(count(*) FILTER (WHERE movie_id IN (SELECT id FROM d) OR genre_id = 40) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT (movie_id IN (SELECT id FROM d) OR genre_id = 40)) AS BIGINT)
FROM warehouse_movie_genres
UNION ALL
SELECT 'warehouse_ratings',
       CAST(count(*) FILTER (WHERE movie_id IN (SELECT id FROM d)) AS BIGINT),
       CAST(count(*) FILTER (WHERE movie_id NOT IN (SELECT id FROM d)) AS BIGINT)
FROM warehouse_ratings
"""

STATEMENTS = {
    "manifest_audit": MANIFEST_AUDIT,
    "drift_history": DRIFT_HISTORY,
    "latest_usable_snapshot": LATEST_USABLE_SNAPSHOT,
    "source_ratings": SOURCE_RATINGS,
    "ordered_page_ratings": ORDERED_PAGE_RATINGS,
    "movie_ratings": MOVIE_RATINGS,
    "paged_export": PAGED_EXPORT,
    "csv_stage_scan": CSV_STAGE_SCAN,
    "row_counts": ROW_COUNTS,
    "cascade_delete": CASCADE_DELETE,
}
