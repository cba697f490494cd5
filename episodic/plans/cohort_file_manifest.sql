WITH details AS (
    SELECT * FROM {{multimodal_training_details}}
), files AS (
    SELECT 'cxr_image' AS kind, unnest(matched_cxr_image_paths) AS path, hadm_id, subject_id FROM details
    UNION ALL SELECT 'cxr_report', unnest(matched_cxr_report_paths), hadm_id, subject_id FROM details
    UNION ALL SELECT 'ecg_waveform', unnest(matched_ecg_waveform_paths), hadm_id, subject_id FROM details
    UNION ALL SELECT 'echo_dicom', unnest(matched_echo_dicom_paths), hadm_id, subject_id FROM details
)
SELECT kind, path, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS subjects
FROM files WHERE path <> '' GROUP BY kind, path
