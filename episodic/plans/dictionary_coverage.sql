-- Per code version, diagnoses and distinct codes without an exact dictionary title.
WITH d AS (
  SELECT d.icd_version, d.icd_code,
         NOT EXISTS (SELECT 1 FROM icd_titles t
                     WHERE t.icd_code = d.icd_code AND t.icd_version = d.icd_version) AS untitled
  FROM diagnoses d
)
SELECT icd_version, count(*) AS diagnosis_rows,
       CAST(sum(CASE WHEN untitled THEN 1 ELSE 0 END) AS BIGINT) AS untitled_rows,
       count(DISTINCT CASE WHEN untitled THEN icd_code END) AS untitled_codes
FROM d GROUP BY icd_version
