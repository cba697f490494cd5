WITH early AS (
    SELECT subject_id, hadm_id, admittime + INTERVAL 48 HOUR AS prediction_time
    FROM {{cohort_admission_intervals}} WHERE dischtime > admittime + INTERVAL 48 HOUR
), notes_known AS (
    SELECT e.hadm_id, count(DISTINCT note_id) AS note_count
    FROM early e JOIN {{matched_note_content}} n ON n.hadm_id = e.hadm_id
    WHERE regexp_full_match(storetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
      AND TRY_CAST(storetime AS TIMESTAMP) <= prediction_time
    GROUP BY e.hadm_id
), images_known AS (
    SELECT e.hadm_id, count(DISTINCT dicom_id) AS cxr_image_count,
           arg_max(atelectasis, (cxr_time, dicom_id)) FILTER (atelectasis IS NOT NULL) AS atelectasis,
           arg_max(cardiomegaly, (cxr_time, dicom_id)) FILTER (cardiomegaly IS NOT NULL) AS cardiomegaly,
           arg_max(consolidation, (cxr_time, dicom_id)) FILTER (consolidation IS NOT NULL) AS consolidation,
           arg_max(edema, (cxr_time, dicom_id)) FILTER (edema IS NOT NULL) AS edema,
           arg_max(enlarged_cardiomediastinum, (cxr_time, dicom_id)) FILTER (enlarged_cardiomediastinum IS NOT NULL) AS enlarged_cardiomediastinum,
           arg_max(fracture, (cxr_time, dicom_id)) FILTER (fracture IS NOT NULL) AS fracture,
           arg_max(lung_lesion, (cxr_time, dicom_id)) FILTER (lung_lesion IS NOT NULL) AS lung_lesion,
           arg_max(lung_opacity, (cxr_time, dicom_id)) FILTER (lung_opacity IS NOT NULL) AS lung_opacity,
           arg_max(no_finding, (cxr_time, dicom_id)) FILTER (no_finding IS NOT NULL) AS no_finding,
           arg_max(pleural_effusion, (cxr_time, dicom_id)) FILTER (pleural_effusion IS NOT NULL) AS pleural_effusion,
           arg_max(pleural_other, (cxr_time, dicom_id)) FILTER (pleural_other IS NOT NULL) AS pleural_other,
           arg_max(pneumonia, (cxr_time, dicom_id)) FILTER (pneumonia IS NOT NULL) AS pneumonia,
           arg_max(pneumothorax, (cxr_time, dicom_id)) FILTER (pneumothorax IS NOT NULL) AS pneumothorax,
           arg_max(support_devices, (cxr_time, dicom_id)) FILTER (support_devices IS NOT NULL) AS support_devices
    FROM early e JOIN {{matched_cxr_images}} i ON i.hadm_id = e.hadm_id AND cxr_time <= prediction_time
    GROUP BY e.hadm_id
), ecgs_known AS (
    SELECT e.hadm_id, count(DISTINCT study_id) AS ecg_count,
           arg_max(rr_interval, (ecg_time, study_id)) FILTER (rr_interval <> 29999) AS rr_interval,
           arg_max(p_onset, (ecg_time, study_id)) FILTER (p_onset <> 29999) AS p_onset,
           arg_max(p_end, (ecg_time, study_id)) FILTER (p_end <> 29999) AS p_end,
           arg_max(qrs_onset, (ecg_time, study_id)) FILTER (qrs_onset <> 29999) AS qrs_onset,
           arg_max(qrs_end, (ecg_time, study_id)) FILTER (qrs_end <> 29999) AS qrs_end,
           arg_max(t_end, (ecg_time, study_id)) FILTER (t_end <> 29999) AS t_end,
           arg_max(p_axis, (ecg_time, study_id)) FILTER (p_axis <> 29999) AS p_axis,
           arg_max(qrs_axis, (ecg_time, study_id)) FILTER (qrs_axis <> 29999) AS qrs_axis,
           arg_max(t_axis, (ecg_time, study_id)) FILTER (t_axis <> 29999) AS t_axis
    FROM early e JOIN {{matched_ecg_measurements}} m ON m.hadm_id = e.hadm_id AND ecg_time <= prediction_time
    GROUP BY e.hadm_id
), echoes_known AS (
    SELECT e.hadm_id, count(DISTINCT study_id) AS echo_study_count
    FROM early e JOIN {{echo_admission_matches}} s ON s.hadm_id = e.hadm_id AND echo_time <= prediction_time
    GROUP BY e.hadm_id
)
SELECT e.subject_id, e.hadm_id, prediction_time, a.hospital_expire_flag AS mortality_in_hospital,
       coalesce(note_count, 0) AS note_count, coalesce(cxr_image_count, 0) AS cxr_image_count,
       coalesce(ecg_count, 0) AS ecg_count, coalesce(echo_study_count, 0) AS echo_study_count,
       rr_interval, p_onset, p_end, qrs_onset, qrs_end, t_end, p_axis, qrs_axis, t_axis,
       atelectasis::INT AS atelectasis, cardiomegaly::INT AS cardiomegaly, consolidation::INT AS consolidation, edema::INT AS edema, enlarged_cardiomediastinum::INT AS enlarged_cardiomediastinum, fracture::INT AS fracture, lung_lesion::INT AS lung_lesion, lung_opacity::INT AS lung_opacity, no_finding::INT AS no_finding, pleural_effusion::INT AS pleural_effusion, pleural_other::INT AS pleural_other, pneumonia::INT AS pneumonia, pneumothorax::INT AS pneumothorax, support_devices::INT AS support_devices
FROM early e JOIN admissions a ON a.hadm_id = e.hadm_id
LEFT JOIN notes_known n ON n.hadm_id = e.hadm_id
LEFT JOIN images_known i ON i.hadm_id = e.hadm_id
LEFT JOIN ecgs_known g ON g.hadm_id = e.hadm_id
LEFT JOIN echoes_known s ON s.hadm_id = e.hadm_id
