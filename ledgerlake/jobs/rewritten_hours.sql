-- Bronze paths written more than once, with the live (latest) write.
SELECT min(source) AS source, path,
       count(DISTINCT file_id) AS writes,
       min(written_at) AS first_written_at,
       max(written_at) AS last_written_at,
       first(file_id ORDER BY written_at DESC, file_id DESC) AS live_file_id
FROM sales_envelopes
GROUP BY path
HAVING count(DISTINCT file_id) >= 2
