-- Per input table, rows, distinct rows and repeated rows.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS distinct_rows
UNION ALL
SELECT 'admissions' AS table_name, (SELECT count(*) FROM admissions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS distinct_rows
UNION ALL
SELECT 'icustays' AS table_name, (SELECT count(*) FROM icustays) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM icustays)) AS distinct_rows
UNION ALL
SELECT 'diagnoses' AS table_name, (SELECT count(*) FROM diagnoses) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses)) AS distinct_rows
UNION ALL
SELECT 'icd_titles' AS table_name, (SELECT count(*) FROM icd_titles) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM icd_titles)) AS distinct_rows
UNION ALL
SELECT 'category_rules' AS table_name, (SELECT count(*) FROM category_rules) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category_rules)) AS distinct_rows
UNION ALL
SELECT 'notes' AS table_name, (SELECT count(*) FROM notes) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM notes)) AS distinct_rows
UNION ALL
SELECT 'cxr_images' AS table_name, (SELECT count(*) FROM cxr_images) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cxr_images)) AS distinct_rows
UNION ALL
SELECT 'report_files' AS table_name, (SELECT count(*) FROM report_files) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM report_files)) AS distinct_rows
UNION ALL
SELECT 'ecg_records' AS table_name, (SELECT count(*) FROM ecg_records) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ecg_records)) AS distinct_rows
UNION ALL
SELECT 'ecg_note_links' AS table_name, (SELECT count(*) FROM ecg_note_links) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ecg_note_links)) AS distinct_rows
UNION ALL
SELECT 'echo_files' AS table_name, (SELECT count(*) FROM echo_files) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM echo_files)) AS distinct_rows
)
