-- Admissions of the first 100 patients by id.
SELECT hadm_id, subject_id, admittime, dischtime, deathtime, admission_type,
       discharge_location, hospital_expire_flag
FROM admissions
WHERE subject_id IN (SELECT DISTINCT subject_id FROM admissions
                     WHERE subject_id IS NOT NULL ORDER BY subject_id LIMIT 100)
