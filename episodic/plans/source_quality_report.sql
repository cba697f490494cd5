-- Per table and column: rows, nulls and blank strings of the raw inputs.
SELECT 'patients' AS table_name, 'subject_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "subject_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "gender" IS NULL) AS nulls,
       count(*) FILTER (WHERE "gender" IS NOT NULL AND regexp_full_match("gender", '[\s\pZ\x0b\x85]*')) AS blanks
FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'anchor_age' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "anchor_age" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'dod' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "dod" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM patients
UNION ALL
SELECT 'admissions' AS table_name, 'hadm_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "hadm_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'subject_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "subject_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admittime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "admittime" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'dischtime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "dischtime" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'deathtime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "deathtime" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admission_type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "admission_type" IS NULL) AS nulls,
       count(*) FILTER (WHERE "admission_type" IS NOT NULL AND regexp_full_match("admission_type", '[\s\pZ\x0b\x85]*')) AS blanks
FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'discharge_location' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "discharge_location" IS NULL) AS nulls,
       count(*) FILTER (WHERE "discharge_location" IS NOT NULL AND regexp_full_match("discharge_location", '[\s\pZ\x0b\x85]*')) AS blanks
FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'hospital_expire_flag' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "hospital_expire_flag" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM admissions
UNION ALL
SELECT 'icustays' AS table_name, 'stay_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "stay_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'subject_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "subject_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'hadm_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "hadm_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'first_careunit' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "first_careunit" IS NULL) AS nulls,
       count(*) FILTER (WHERE "first_careunit" IS NOT NULL AND regexp_full_match("first_careunit", '[\s\pZ\x0b\x85]*')) AS blanks
FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'intime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "intime" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'outtime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "outtime" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'los' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "los" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM icustays
UNION ALL
SELECT 'diagnoses' AS table_name, 'subject_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "subject_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'hadm_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "hadm_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'seq_num' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "seq_num" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'icd_code' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "icd_code" IS NULL) AS nulls,
       count(*) FILTER (WHERE "icd_code" IS NOT NULL AND regexp_full_match("icd_code", '[\s\pZ\x0b\x85]*')) AS blanks
FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'icd_version' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "icd_version" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM diagnoses
UNION ALL
SELECT 'icd_titles' AS table_name, 'icd_code' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "icd_code" IS NULL) AS nulls,
       count(*) FILTER (WHERE "icd_code" IS NOT NULL AND regexp_full_match("icd_code", '[\s\pZ\x0b\x85]*')) AS blanks
FROM icd_titles
UNION ALL
SELECT 'icd_titles' AS table_name, 'icd_version' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "icd_version" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM icd_titles
UNION ALL
SELECT 'icd_titles' AS table_name, 'long_title' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "long_title" IS NULL) AS nulls,
       count(*) FILTER (WHERE "long_title" IS NOT NULL AND regexp_full_match("long_title", '[\s\pZ\x0b\x85]*')) AS blanks
FROM icd_titles
UNION ALL
SELECT 'category_rules' AS table_name, 'internal_code' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "internal_code" IS NULL) AS nulls,
       count(*) FILTER (WHERE "internal_code" IS NOT NULL AND regexp_full_match("internal_code", '[\s\pZ\x0b\x85]*')) AS blanks
FROM category_rules
UNION ALL
SELECT 'category_rules' AS table_name, 'level' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "level" IS NULL) AS nulls,
       count(*) FILTER (WHERE "level" IS NOT NULL AND regexp_full_match("level", '[\s\pZ\x0b\x85]*')) AS blanks
FROM category_rules
UNION ALL
SELECT 'category_rules' AS table_name, 'priority' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "priority" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM category_rules
UNION ALL
SELECT 'category_rules' AS table_name, 'icd9_code' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "icd9_code" IS NULL) AS nulls,
       count(*) FILTER (WHERE "icd9_code" IS NOT NULL AND regexp_full_match("icd9_code", '[\s\pZ\x0b\x85]*')) AS blanks
FROM category_rules
UNION ALL
SELECT 'category_rules' AS table_name, 'icd10_code' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "icd10_code" IS NULL) AS nulls,
       count(*) FILTER (WHERE "icd10_code" IS NOT NULL AND regexp_full_match("icd10_code", '[\s\pZ\x0b\x85]*')) AS blanks
FROM category_rules
UNION ALL
SELECT 'category_rules' AS table_name, 'english_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "english_name" IS NULL) AS nulls,
       count(*) FILTER (WHERE "english_name" IS NOT NULL AND regexp_full_match("english_name", '[\s\pZ\x0b\x85]*')) AS blanks
FROM category_rules
UNION ALL
SELECT 'category_rules' AS table_name, 'native_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "native_name" IS NULL) AS nulls,
       count(*) FILTER (WHERE "native_name" IS NOT NULL AND regexp_full_match("native_name", '[\s\pZ\x0b\x85]*')) AS blanks
FROM category_rules
UNION ALL
SELECT 'notes' AS table_name, 'note_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "note_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE "note_id" IS NOT NULL AND regexp_full_match("note_id", '[\s\pZ\x0b\x85]*')) AS blanks
FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'subject_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "subject_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'hadm_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "hadm_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'note_type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "note_type" IS NULL) AS nulls,
       count(*) FILTER (WHERE "note_type" IS NOT NULL AND regexp_full_match("note_type", '[\s\pZ\x0b\x85]*')) AS blanks
FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'note_seq' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "note_seq" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'charttime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "charttime" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'storetime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "storetime" IS NULL) AS nulls,
       count(*) FILTER (WHERE "storetime" IS NOT NULL AND regexp_full_match("storetime", '[\s\pZ\x0b\x85]*')) AS blanks
FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'text' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "text" IS NULL) AS nulls,
       count(*) FILTER (WHERE "text" IS NOT NULL AND regexp_full_match("text", '[\s\pZ\x0b\x85]*')) AS blanks
FROM notes
UNION ALL
SELECT 'cxr_images' AS table_name, 'dicom_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "dicom_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE "dicom_id" IS NOT NULL AND regexp_full_match("dicom_id", '[\s\pZ\x0b\x85]*')) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'subject_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "subject_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'study_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "study_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'study_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "study_date" IS NULL) AS nulls,
       count(*) FILTER (WHERE "study_date" IS NOT NULL AND regexp_full_match("study_date", '[\s\pZ\x0b\x85]*')) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'study_time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "study_time" IS NULL) AS nulls,
       count(*) FILTER (WHERE "study_time" IS NOT NULL AND regexp_full_match("study_time", '[\s\pZ\x0b\x85]*')) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'view_position' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "view_position" IS NULL) AS nulls,
       count(*) FILTER (WHERE "view_position" IS NOT NULL AND regexp_full_match("view_position", '[\s\pZ\x0b\x85]*')) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'image_path' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "image_path" IS NULL) AS nulls,
       count(*) FILTER (WHERE "image_path" IS NOT NULL AND regexp_full_match("image_path", '[\s\pZ\x0b\x85]*')) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'report_path' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_path" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_path" IS NOT NULL AND regexp_full_match("report_path", '[\s\pZ\x0b\x85]*')) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'atelectasis' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "atelectasis" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'cardiomegaly' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "cardiomegaly" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'consolidation' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "consolidation" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'edema' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "edema" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'enlarged_cardiomediastinum' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "enlarged_cardiomediastinum" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'fracture' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "fracture" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'lung_lesion' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "lung_lesion" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'lung_opacity' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "lung_opacity" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'no_finding' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "no_finding" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'pleural_effusion' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "pleural_effusion" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'pleural_other' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "pleural_other" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'pneumonia' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "pneumonia" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'pneumothorax' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "pneumothorax" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'cxr_images' AS table_name, 'support_devices' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "support_devices" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM cxr_images
UNION ALL
SELECT 'report_files' AS table_name, 'path' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "path" IS NULL) AS nulls,
       count(*) FILTER (WHERE "path" IS NOT NULL AND regexp_full_match("path", '[\s\pZ\x0b\x85]*')) AS blanks
FROM report_files
UNION ALL
SELECT 'report_files' AS table_name, 'modification_time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "modification_time" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM report_files
UNION ALL
SELECT 'report_files' AS table_name, 'length' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "length" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM report_files
UNION ALL
SELECT 'report_files' AS table_name, 'content' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "content" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM report_files
UNION ALL
SELECT 'ecg_records' AS table_name, 'study_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "study_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'subject_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "subject_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'cart_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "cart_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'ecg_time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "ecg_time" IS NULL) AS nulls,
       count(*) FILTER (WHERE "ecg_time" IS NOT NULL AND regexp_full_match("ecg_time", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'path' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "path" IS NULL) AS nulls,
       count(*) FILTER (WHERE "path" IS NOT NULL AND regexp_full_match("path", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'bandwidth' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "bandwidth" IS NULL) AS nulls,
       count(*) FILTER (WHERE "bandwidth" IS NOT NULL AND regexp_full_match("bandwidth", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'filtering' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "filtering" IS NULL) AS nulls,
       count(*) FILTER (WHERE "filtering" IS NOT NULL AND regexp_full_match("filtering", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'rr_interval' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "rr_interval" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'p_onset' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "p_onset" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'p_end' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "p_end" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'qrs_onset' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "qrs_onset" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'qrs_end' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "qrs_end" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 't_end' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "t_end" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'p_axis' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "p_axis" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'qrs_axis' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "qrs_axis" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 't_axis' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "t_axis" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_0' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_0" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_0" IS NOT NULL AND regexp_full_match("report_0", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_1' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_1" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_1" IS NOT NULL AND regexp_full_match("report_1", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_2' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_2" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_2" IS NOT NULL AND regexp_full_match("report_2", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_3' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_3" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_3" IS NOT NULL AND regexp_full_match("report_3", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_4' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_4" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_4" IS NOT NULL AND regexp_full_match("report_4", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_5' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_5" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_5" IS NOT NULL AND regexp_full_match("report_5", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_6' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_6" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_6" IS NOT NULL AND regexp_full_match("report_6", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_7' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_7" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_7" IS NOT NULL AND regexp_full_match("report_7", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_8' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_8" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_8" IS NOT NULL AND regexp_full_match("report_8", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_9' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_9" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_9" IS NOT NULL AND regexp_full_match("report_9", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_10' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_10" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_10" IS NOT NULL AND regexp_full_match("report_10", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_11' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_11" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_11" IS NOT NULL AND regexp_full_match("report_11", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_12' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_12" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_12" IS NOT NULL AND regexp_full_match("report_12", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_13' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_13" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_13" IS NOT NULL AND regexp_full_match("report_13", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_14' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_14" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_14" IS NOT NULL AND regexp_full_match("report_14", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_15' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_15" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_15" IS NOT NULL AND regexp_full_match("report_15", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_16' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_16" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_16" IS NOT NULL AND regexp_full_match("report_16", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_records' AS table_name, 'report_17' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "report_17" IS NULL) AS nulls,
       count(*) FILTER (WHERE "report_17" IS NOT NULL AND regexp_full_match("report_17", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_records
UNION ALL
SELECT 'ecg_note_links' AS table_name, 'subject_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "subject_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_note_links
UNION ALL
SELECT 'ecg_note_links' AS table_name, 'study_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "study_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_note_links
UNION ALL
SELECT 'ecg_note_links' AS table_name, 'note_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "note_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE "note_id" IS NOT NULL AND regexp_full_match("note_id", '[\s\pZ\x0b\x85]*')) AS blanks
FROM ecg_note_links
UNION ALL
SELECT 'ecg_note_links' AS table_name, 'note_seq' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "note_seq" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_note_links
UNION ALL
SELECT 'ecg_note_links' AS table_name, 'charttime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "charttime" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM ecg_note_links
UNION ALL
SELECT 'echo_files' AS table_name, 'subject_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "subject_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM echo_files
UNION ALL
SELECT 'echo_files' AS table_name, 'study_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "study_id" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM echo_files
UNION ALL
SELECT 'echo_files' AS table_name, 'study_datetime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "study_datetime" IS NULL) AS nulls,
       count(*) FILTER (WHERE "study_datetime" IS NOT NULL AND regexp_full_match("study_datetime", '[\s\pZ\x0b\x85]*')) AS blanks
FROM echo_files
UNION ALL
SELECT 'echo_files' AS table_name, 'note_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "note_id" IS NULL) AS nulls,
       count(*) FILTER (WHERE "note_id" IS NOT NULL AND regexp_full_match("note_id", '[\s\pZ\x0b\x85]*')) AS blanks
FROM echo_files
UNION ALL
SELECT 'echo_files' AS table_name, 'note_charttime' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "note_charttime" IS NULL) AS nulls,
       CAST(NULL AS BIGINT) AS blanks
FROM echo_files
UNION ALL
SELECT 'echo_files' AS table_name, 'dicom_filepath' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "dicom_filepath" IS NULL) AS nulls,
       count(*) FILTER (WHERE "dicom_filepath" IS NOT NULL AND regexp_full_match("dicom_filepath", '[\s\pZ\x0b\x85]*')) AS blanks
FROM echo_files
