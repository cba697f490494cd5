-- First ICU stay per admission: earliest intime, null intime last, ties by lowest stay_id.
SELECT hadm_id, stay_id, intime
FROM (
  SELECT hadm_id, stay_id, intime,
         row_number() OVER (PARTITION BY hadm_id ORDER BY intime ASC NULLS LAST, stay_id) AS rn
  FROM icustays
) WHERE rn = 1
