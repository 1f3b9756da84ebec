-- Silver rows of every live bronze record, in DuckDB.
WITH files AS (
    SELECT DISTINCT file_id, source, path, written_at, body FROM sales_envelopes
), live AS (
    SELECT * FROM files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY written_at DESC, file_id DESC) = 1
), docs AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN body END AS doc FROM live
), arrays AS (
    SELECT file_id, json_extract(doc, '$.sales_data') AS arr FROM docs WHERE doc IS NOT NULL
), records AS (
    SELECT file_id, unnest(CAST(arr AS JSON[])) AS rec
    FROM arrays WHERE json_type(arr) = 'ARRAY'
), objects AS (
    SELECT rec FROM records WHERE json_type(rec) = 'OBJECT'
), typed AS (
    SELECT
        CASE json_type(rec, '$.id') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.id')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.id') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.id') AS VARCHAR)
             WHEN 'DOUBLE' THEN CAST(json_extract(rec, '$.id') AS VARCHAR) END AS user_id,
        CASE json_type(rec, '$.first_name') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.first_name')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.first_name') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.first_name') AS VARCHAR) END AS firstname,
        CASE json_type(rec, '$.last_name') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.last_name')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.last_name') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.last_name') AS VARCHAR) END AS lastname,
        CASE json_type(rec, '$.gender') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.gender')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.gender') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.gender') AS VARCHAR) END AS gender,
        CASE json_type(rec, '$.job') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.job')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.job') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.job') AS VARCHAR) END AS job,
        CASE json_type(rec, '$.ipv4') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.ipv4')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.ipv4') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.ipv4') AS VARCHAR) END AS ip_address,
        CASE WHEN json_type(rec, '$.dob') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(rec, '$.dob'), '\d{4}-\d{2}-\d{2}')
                  AND substr(json_extract_string(rec, '$.dob'), 1, 4) <> '0000'
             THEN CAST(try_strptime(json_extract_string(rec, '$.dob'), '%Y-%m-%d') AS DATE) END
            AS date_of_birth,
        CASE json_type(rec, '$.address') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.address')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.address') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.address') AS VARCHAR) END AS address,
        CASE json_type(rec, '$.street_address') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.street_address')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.street_address') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.street_address') AS VARCHAR) END AS street_address,
        CASE json_type(rec, '$.city') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.city')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.city') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.city') AS VARCHAR) END AS city,
        CASE json_type(rec, '$.state') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.state')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.state') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.state') AS VARCHAR) END AS state,
        CASE json_type(rec, '$.postal_code') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.postal_code')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.postal_code') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.postal_code') AS VARCHAR) END AS postal_code,
        CASE json_type(rec, '$.country') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.country')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.country') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.country') AS VARCHAR) END AS country,
        CASE json_type(rec, '$.product_id') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.product_id')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.product_id') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.product_id') AS VARCHAR) END AS product_id,
        CASE json_type(rec, '$.product_name') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.product_name')
             WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.product_name') AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.product_name') AS VARCHAR) END AS product_name,
        CASE WHEN json_type(rec, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(rec, '$.unit_price') AS DOUBLE) END AS unit_price,
        CASE WHEN json_type(rec, '$.quantity') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(rec, '$.quantity') AS BIGINT)
             WHEN json_type(rec, '$.quantity') = 'DOUBLE'
                  AND CAST(json_extract(rec, '$.quantity') AS DOUBLE)
                      = floor(CAST(json_extract(rec, '$.quantity') AS DOUBLE))
             THEN CAST(json_extract(rec, '$.quantity') AS BIGINT) END AS quantity,
        CASE WHEN json_type(rec, '$.event_ts') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(rec, '$.event_ts'),
                                        '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                  AND substr(json_extract_string(rec, '$.event_ts'), 1, 4) <> '0000'
                  AND try_strptime(substr(json_extract_string(rec, '$.event_ts'), 1, 19),
                                   '%Y-%m-%d %H:%M:%S') IS NOT NULL
             THEN CAST(substr(json_extract_string(rec, '$.event_ts'), 1, 10) AS DATE) END AS event_ts
    FROM objects
)
SELECT user_id, firstname, lastname, gender, job, ip_address, date_of_birth, address,
       street_address, city, state, postal_code, country, product_id, product_name,
       unit_price, quantity, event_ts,
       CAST(year(event_ts) AS INTEGER) AS year,
       CAST(month(event_ts) AS INTEGER) AS month,
       CAST(day(event_ts) AS INTEGER) AS day,
       md5(concat_ws('', address, street_address, postal_code, city, state, country)) AS location_id,
       md5(concat_ws('', CAST(year(event_ts) AS INTEGER), CAST(month(event_ts) AS INTEGER),
                     CAST(day(event_ts) AS INTEGER))) AS date_id
FROM typed
