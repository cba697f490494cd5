WITH starts AS (
    SELECT cvd_coarse_category, subject_id, min(dischtime) AS start
    FROM {{cardiovascular_cohort}} GROUP BY ALL
), ends AS (
    SELECT subject_id, min(final_death_date) AS death, max(dischtime) + INTERVAL 365 DAY AS seen_until
    FROM {{admission_outcome_labels}} GROUP BY subject_id
), patients_seen AS (
    SELECT cvd_coarse_category,
           (epoch_us(least(coalesce(death, seen_until), seen_until)) - epoch_us(start)) // 86400000000 AS day,
           coalesce(death <= seen_until, false) AS died
    FROM starts JOIN ends USING (subject_id)
    WHERE start IS NOT NULL AND (death IS NULL OR death > start)
), death_days AS (
    SELECT cvd_coarse_category, day, count(*) AS deaths,
           (SELECT count(*) FROM patients_seen o
             WHERE o.cvd_coarse_category = p.cvd_coarse_category AND o.day >= p.day) AS at_risk
    FROM patients_seen p WHERE died GROUP BY cvd_coarse_category, day
)
SELECT cvd_coarse_category, day, at_risk, deaths,
       (SELECT product(1 - e.deaths / e.at_risk) FROM death_days e
         WHERE e.cvd_coarse_category = d.cvd_coarse_category AND e.day <= d.day) AS survival
FROM death_days d
