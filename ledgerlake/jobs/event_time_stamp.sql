-- Each landed file's write time as the landing text stamp.
SELECT DISTINCT file_id, written_at,
       CASE WHEN epoch_us(written_at) % 1000000 = 0
            THEN strftime(written_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(written_at, '%Y-%m-%d %H:%M:%S.%f') END AS stamp
FROM sales_envelopes
