-- The patient's following admission by admittime (nulls last), then hadm_id.
SELECT hadm_id, subject_id, admittime,
       lead(hadm_id) OVER w AS next_hadm_id,
       lead(admittime) OVER w AS next_admittime
FROM admissions
WINDOW w AS (PARTITION BY subject_id ORDER BY admittime ASC NULLS LAST, hadm_id)
