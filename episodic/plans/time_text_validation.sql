-- Per time column arriving as text: rows, missing and unreadable values.
WITH pat AS (
  SELECT '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?' AS p
), cx AS (
  SELECT *, split_part(study_time, '.', 1) AS whole FROM cxr_images
), cx2 AS (
  SELECT *, CASE WHEN length(whole) < 6 THEN lpad(whole, 6, '0') ELSE whole END AS t6 FROM cx
), cx3 AS (
  SELECT *, (study_date IS NULL OR study_date = '' OR study_time IS NULL OR study_time = '')
              AS missing,
         CASE WHEN regexp_full_match(study_date, '[0-9]{8}') AND whole <> ''
                   AND regexp_full_match(t6, '[0-9]{6}')
                   AND substr(t6, 1, 2) <= '23' AND substr(t6, 3, 2) <= '59'
                   AND substr(t6, 5, 2) <= '59'
              THEN try_strptime(study_date || ' ' || t6, '%Y%m%d %H%M%S') END AS t
  FROM cx2
)
SELECT 'notes.storetime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE storetime IS NULL OR storetime = '') AS missing,
       count(*) FILTER (WHERE NOT (storetime IS NULL OR storetime = '')
         AND (NOT regexp_full_match(storetime, (SELECT p FROM pat))
              OR TRY_CAST(storetime AS TIMESTAMP) IS NULL)) AS unreadable
FROM notes
UNION ALL
SELECT 'ecg_records.ecg_time', count(*),
       count(*) FILTER (WHERE ecg_time IS NULL OR ecg_time = ''),
       count(*) FILTER (WHERE NOT (ecg_time IS NULL OR ecg_time = '')
         AND (NOT regexp_full_match(ecg_time, (SELECT p FROM pat))
              OR TRY_CAST(ecg_time AS TIMESTAMP) IS NULL))
FROM ecg_records
UNION ALL
SELECT 'echo_files.study_datetime', count(*),
       count(*) FILTER (WHERE study_datetime IS NULL OR study_datetime = ''),
       count(*) FILTER (WHERE NOT (study_datetime IS NULL OR study_datetime = '')
         AND (NOT regexp_full_match(study_datetime, (SELECT p FROM pat))
              OR TRY_CAST(study_datetime AS TIMESTAMP) IS NULL))
FROM echo_files
UNION ALL
SELECT 'cxr_images.study_date+study_time', count(*), count(*) FILTER (WHERE missing),
       count(*) FILTER (WHERE NOT missing AND t IS NULL)
FROM cx3
