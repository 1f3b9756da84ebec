-- Hours with a live envelope and missing hours, per source and path day.
WITH files AS (
    SELECT DISTINCT file_id, source, path, written_at FROM sales_envelopes
), live AS (
    SELECT * FROM files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY written_at DESC, file_id DESC) = 1
), parts AS (
    SELECT source,
           CAST(regexp_extract(path, 'year=(\d+)', 1) AS INTEGER) AS year,
           CAST(regexp_extract(path, 'month=(\d+)', 1) AS INTEGER) AS month,
           CAST(regexp_extract(path, 'day=(\d+)', 1) AS INTEGER) AS day,
           CAST(regexp_extract(path, 'hour=(\d+)', 1) AS INTEGER) AS hour
    FROM live
), per_day AS (
    SELECT source, year, month, day, list(DISTINCT hour) AS hours FROM parts GROUP BY ALL
)
SELECT source, year, month, day, CAST(len(hours) AS INTEGER) AS hours_present,
       CAST(list_sort(list_filter(range(0, 24), lambda h: NOT list_contains(hours, CAST(h AS INTEGER))))
            AS INTEGER[]) AS missing_hours
FROM per_day
