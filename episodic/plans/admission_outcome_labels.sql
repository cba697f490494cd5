-- All four outcome labels with their anchors, one row per admission.
WITH fs AS (
  SELECT hadm_id, stay_id FROM (
    SELECT hadm_id, stay_id,
           row_number() OVER (PARTITION BY hadm_id ORDER BY intime ASC NULLS LAST, stay_id) AS rn
    FROM icustays) WHERE rn = 1
), n AS (
  SELECT *, lead(hadm_id) OVER w AS next_hadm_id, lead(admittime) OVER w AS next_admittime
  FROM admissions
  WINDOW w AS (PARTITION BY subject_id ORDER BY admittime ASC NULLS LAST, hadm_id)
), j AS (
  SELECT n.subject_id, n.hadm_id, n.admittime, n.dischtime, CAST(p.dod AS TIMESTAMP) AS dod,
         coalesce(n.deathtime, CAST(p.dod AS TIMESTAMP)) AS final_death_date,
         c.stay_id AS curr_stay_id, n.next_hadm_id, n.next_admittime, x.stay_id AS next_stay_id,
         n.hospital_expire_flag
  FROM n
  LEFT JOIN patients p ON p.subject_id = n.subject_id
  LEFT JOIN fs c ON c.hadm_id = n.hadm_id
  LEFT JOIN fs x ON x.hadm_id = n.next_hadm_id
), g AS (
  SELECT *,
         (epoch_us(final_death_date) - epoch_us(dischtime)) / 86400000000.0 AS death_gap,
         (epoch_us(next_admittime) - epoch_us(dischtime)) / 86400000000.0 AS next_gap
  FROM j
)
SELECT subject_id, hadm_id, admittime, dischtime, dod, final_death_date,
       CAST(round_even(death_gap, 0) AS BIGINT) AS days_disch_to_death, curr_stay_id,
       next_hadm_id, next_admittime,
       CAST(round_even(next_gap, 0) AS BIGINT) AS days_to_next_admission, next_stay_id,
       CAST(hospital_expire_flag AS INTEGER) AS mortality_in_hospital,
       CASE WHEN death_gap > 0 AND death_gap <= 30 THEN 1 ELSE 0 END AS mortality_30d,
       CASE WHEN next_gap > 0 AND next_gap <= 30 THEN 1 ELSE 0 END AS readmission_30d_hosp,
       CASE WHEN next_gap > 0 AND next_gap <= 30 AND next_stay_id IS NOT NULL THEN 1 ELSE 0 END
         AS readmission_30d_icu
FROM g
