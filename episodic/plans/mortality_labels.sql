-- In-hospital and 30-day post-discharge mortality per admission.
WITH m AS (
  SELECT a.hadm_id, a.subject_id, a.dischtime, CAST(p.dod AS TIMESTAMP) AS dod,
         coalesce(a.deathtime, CAST(p.dod AS TIMESTAMP)) AS final_death_date,
         a.hospital_expire_flag
  FROM admissions a LEFT JOIN patients p ON p.subject_id = a.subject_id
), g AS (
  SELECT *, (epoch_us(final_death_date) - epoch_us(dischtime)) / 86400000000.0 AS gap FROM m
)
SELECT hadm_id, subject_id, dischtime, dod, final_death_date,
       CAST(round_even(gap, 0) AS BIGINT) AS days_disch_to_death,
       CAST(hospital_expire_flag AS INTEGER) AS mortality_in_hospital,
       CASE WHEN gap > 0 AND gap <= 30 THEN 1 ELSE 0 END AS mortality_30d
FROM g
