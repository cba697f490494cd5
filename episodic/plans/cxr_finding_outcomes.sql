WITH long AS (
    SELECT hadm_id, finding, v FROM {{matched_cxr_images}}
    UNPIVOT INCLUDE NULLS (v FOR finding IN (
        atelectasis, cardiomegaly, consolidation, edema, enlarged_cardiomediastinum, fracture, lung_lesion, lung_opacity,
        no_finding, pleural_effusion, pleural_other, pneumonia, pneumothorax, support_devices))
), states AS (
    SELECT hadm_id, finding, CASE WHEN bool_or(v = 1) THEN 'positive' WHEN bool_or(v = -1) THEN 'uncertain'
                                  WHEN bool_or(v = 0) THEN 'negative' ELSE 'unmentioned' END AS state
    FROM long GROUP BY hadm_id, finding
)
SELECT finding, state, count(*) AS admissions,
       avg(coalesce(mortality_in_hospital, 0)) AS mortality_in_hospital_rate, avg(coalesce(mortality_30d, 0)) AS mortality_30d_rate,
       avg(coalesce(readmission_30d_hosp, 0)) AS readmission_30d_hosp_rate, avg(coalesce(readmission_30d_icu, 0)) AS readmission_30d_icu_rate
FROM states LEFT JOIN {{admission_outcome_labels}} l USING (hadm_id)
GROUP BY finding, state
