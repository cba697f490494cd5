WITH patients_in AS (
    SELECT DISTINCT subject_id FROM {{cardiovascular_cohort}}
), assigned AS (
    SELECT DISTINCT note_id, subject_id, own_hadm_id, charttime FROM {{note_admission_assignment}}
), found AS (
    SELECT 'note' AS modality, subject_id, note_id AS event_id, charttime AS event_time
    FROM notes n
    WHERE NOT EXISTS (SELECT 1 FROM assigned a WHERE a.subject_id = n.subject_id AND a.note_id = n.note_id
                      AND a.own_hadm_id IS NOT DISTINCT FROM n.hadm_id AND a.charttime IS NOT DISTINCT FROM n.charttime)
    UNION ALL
    SELECT 'cxr', subject_id, dicom_id, cxr_time FROM {{cxr_image_times}}
    WHERE dicom_id NOT IN (SELECT dicom_id FROM {{cxr_admission_matches}})
    UNION ALL
    SELECT 'ecg', subject_id, CAST(study_id AS VARCHAR), ecg_time FROM {{ecg_time_parse}}
    WHERE study_id NOT IN (SELECT study_id FROM {{ecg_admission_matches}})
    UNION ALL
    SELECT DISTINCT 'echo', t.subject_id, CAST(t.study_id AS VARCHAR), t.echo_time FROM {{echo_time_parse}} t
    WHERE NOT EXISTS (SELECT 1 FROM {{echo_admission_matches}} m
                      WHERE m.subject_id = t.subject_id AND m.study_id = t.study_id AND m.echo_time = t.echo_time)
)
SELECT *, CASE WHEN event_time IS NULL THEN 'no_time'
               WHEN EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = found.subject_id
                            AND found.event_time BETWEEN a.admittime AND a.dischtime) THEN 'other_admission'
               ELSE 'outside_stays' END AS reason
FROM found WHERE subject_id IN (SELECT subject_id FROM patients_in)
