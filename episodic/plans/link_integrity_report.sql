-- References between input tables that point at nothing.
SELECT 'diagnoses.hadm_id→admissions' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM admissions x WHERE x.hadm_id = s.hadm_id)) AS dangling
FROM diagnoses s WHERE s.hadm_id IS NOT NULL
UNION ALL
SELECT 'icustays.hadm_id→admissions' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM admissions x WHERE x.hadm_id = s.hadm_id)) AS dangling
FROM icustays s WHERE s.hadm_id IS NOT NULL
UNION ALL
SELECT 'admissions.subject_id→patients' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patients x WHERE x.subject_id = s.subject_id)) AS dangling
FROM admissions s WHERE s.subject_id IS NOT NULL
UNION ALL
SELECT 'notes.hadm_id→admissions' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM admissions x WHERE x.hadm_id = s.hadm_id)) AS dangling
FROM notes s WHERE s.hadm_id IS NOT NULL
UNION ALL
SELECT 'ecg_note_links.study_id→ecg_records' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ecg_records x WHERE x.study_id = s.study_id)) AS dangling
FROM ecg_note_links s WHERE s.study_id IS NOT NULL
UNION ALL
SELECT 'ecg_note_links.note_id→notes' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM notes x WHERE x.note_id = s.note_id)) AS dangling
FROM ecg_note_links s WHERE s.note_id IS NOT NULL
UNION ALL
SELECT 'echo_files.note_id→notes' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM notes x WHERE x.note_id = s.note_id)) AS dangling
FROM echo_files s WHERE s.note_id IS NOT NULL
UNION ALL
SELECT 'cxr_images.report_path→report_files.path' AS relation, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM report_files x WHERE x.path = s.report_path)) AS dangling
FROM cxr_images s WHERE s.report_path IS NOT NULL
