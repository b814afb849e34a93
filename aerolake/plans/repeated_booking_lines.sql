-- Non-blank booking lines delivered more than once, with their first and last file.
WITH l AS (SELECT * FROM booking_lines WHERE NOT regexp_matches(value, '^\s*$'))
SELECT md5(value) AS value_md5, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       arg_min(file_name, (received_at, file_name, line_no)) AS first_file,
       arg_max(file_name, (received_at, file_name, line_no)) AS last_file
FROM l GROUP BY value HAVING count(*) >= 2
