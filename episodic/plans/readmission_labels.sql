-- Next admission and 30-day hospital / ICU readmission per admission.
WITH fs AS (
  SELECT hadm_id, stay_id FROM (
    SELECT hadm_id, stay_id,
           row_number() OVER (PARTITION BY hadm_id ORDER BY intime ASC NULLS LAST, stay_id) AS rn
    FROM icustays) WHERE rn = 1
), n AS (
  SELECT hadm_id, subject_id, admittime, dischtime,
         lead(hadm_id) OVER w AS next_hadm_id, lead(admittime) OVER w AS next_admittime
  FROM admissions
  WINDOW w AS (PARTITION BY subject_id ORDER BY admittime ASC NULLS LAST, hadm_id)
), g AS (
  SELECT n.*, fs.stay_id AS next_stay_id,
         (epoch_us(next_admittime) - epoch_us(dischtime)) / 86400000000.0 AS gap
  FROM n LEFT JOIN fs ON fs.hadm_id = n.next_hadm_id
)
SELECT hadm_id, subject_id, admittime, dischtime, next_hadm_id, next_admittime,
       CAST(round_even(gap, 0) AS BIGINT) AS days_to_next_admission, next_stay_id,
       CASE WHEN gap > 0 AND gap <= 30 THEN 1 ELSE 0 END AS readmission_30d_hosp,
       CASE WHEN gap > 0 AND gap <= 30 AND next_stay_id IS NOT NULL THEN 1 ELSE 0 END
         AS readmission_30d_icu
FROM g
