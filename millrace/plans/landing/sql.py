"""DuckDB reference query for the file inventory. Tests compare the job with this query."""

LANDING_INVENTORY = """
WITH listed AS (
    SELECT file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           string_split(file_path, '/')[-1] AS file_name, octet_length(file_bytes) AS size_bytes
    FROM landing_files),
counted AS (
    SELECT *, count(*) FILTER (file_name LIKE '%.csv') OVER (PARTITION BY folder)
                  AS csv_files_in_folder
    FROM listed)
SELECT *, CASE WHEN folder LIKE 'subscription/%' THEN csv_files_in_folder = 6 END AS count_ok
FROM counted"""
