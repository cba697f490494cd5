-- Records, admissions and patients at each stage of the cohort build.
WITH cells AS (
  SELECT level, internal_code, priority, 9 AS v, icd9_code AS cell FROM category_rules
  UNION ALL
  SELECT level, internal_code, priority, 10, icd10_code FROM category_rules
), parts AS (
  SELECT level, internal_code, priority, v,
         regexp_replace(unnest(string_split(cell, '/')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS part
  FROM cells WHERE cell IS NOT NULL
), ranges AS (
  SELECT level, internal_code, priority, v,
         upper(replace(regexp_replace(p[1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '.', '')) AS lo,
         upper(replace(regexp_replace(p[-1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '.', '')) AS hi
  FROM (SELECT *, CASE WHEN contains(part, '–') THEN string_split(part, '–')
                       WHEN contains(part, '-') THEN string_split(part, '-')
                       ELSE [part] END AS p
        FROM parts WHERE part <> '')
), codes AS (
  SELECT DISTINCT icd_code, icd_version FROM diagnoses
), hits AS (
  SELECT c.icd_code, c.icd_version, r.level, r.priority, r.internal_code
  FROM codes c JOIN ranges r
    ON r.v = c.icd_version AND r.lo <> ''
   AND length(upper(replace(c.icd_code, '.', ''))) >= 3
   AND left(upper(replace(c.icd_code, '.', '')), length(r.lo)) >= r.lo
   AND left(upper(replace(c.icd_code, '.', '')), length(r.lo)) <= r.hi
), cats AS (
  SELECT c.icd_code, c.icd_version,
         (SELECT arg_min(h.internal_code, h.priority) FROM hits h
           WHERE h.icd_code = c.icd_code AND h.icd_version = c.icd_version
             AND h.level = 'coarse') AS cvd_coarse_category,
         (SELECT arg_min(h.internal_code, h.priority) FROM hits h
           WHERE h.icd_code = c.icd_code AND h.icd_version = c.icd_version
             AND h.level = 'fine') AS cvd_fine_category
  FROM codes c
), fs AS (
  SELECT hadm_id, stay_id FROM (
    SELECT hadm_id, stay_id,
           row_number() OVER (PARTITION BY hadm_id ORDER BY intime ASC NULLS LAST, stay_id) AS rn
    FROM icustays) WHERE rn = 1
), n AS (
  SELECT *, lead(hadm_id) OVER w AS next_hadm_id, lead(admittime) OVER w AS next_admittime
  FROM admissions
  WINDOW w AS (PARTITION BY subject_id ORDER BY admittime ASC NULLS LAST, hadm_id)
), j AS (
  SELECT n.subject_id, n.hadm_id, n.admittime, n.dischtime, CAST(p.dod AS TIMESTAMP) AS dod,
         coalesce(n.deathtime, CAST(p.dod AS TIMESTAMP)) AS final_death_date,
         c.stay_id AS curr_stay_id, n.next_hadm_id, n.next_admittime, x.stay_id AS next_stay_id,
         n.hospital_expire_flag
  FROM n
  LEFT JOIN patients p ON p.subject_id = n.subject_id
  LEFT JOIN fs c ON c.hadm_id = n.hadm_id
  LEFT JOIN fs x ON x.hadm_id = n.next_hadm_id
), g AS (
  SELECT *,
         (epoch_us(final_death_date) - epoch_us(dischtime)) / 86400000000.0 AS death_gap,
         (epoch_us(next_admittime) - epoch_us(dischtime)) / 86400000000.0 AS next_gap
  FROM j
), labels AS (
  SELECT subject_id, hadm_id, admittime, dischtime, dod, final_death_date,
         CAST(round_even(death_gap, 0) AS BIGINT) AS days_disch_to_death, curr_stay_id,
         next_hadm_id, next_admittime,
         CAST(round_even(next_gap, 0) AS BIGINT) AS days_to_next_admission, next_stay_id,
         CAST(hospital_expire_flag AS INTEGER) AS mortality_in_hospital,
         CASE WHEN death_gap > 0 AND death_gap <= 30 THEN 1 ELSE 0 END AS mortality_30d,
         CASE WHEN next_gap > 0 AND next_gap <= 30 THEN 1 ELSE 0 END AS readmission_30d_hosp,
         CASE WHEN next_gap > 0 AND next_gap <= 30 AND next_stay_id IS NOT NULL THEN 1 ELSE 0 END
           AS readmission_30d_icu
  FROM g
), details AS (
  SELECT d.subject_id, d.hadm_id, d.seq_num, d.icd_code, d.icd_version, t.long_title,
         l.mortality_in_hospital, l.mortality_30d, l.readmission_30d_hosp, l.readmission_30d_icu,
         l.admittime, l.dischtime, l.dod, l.final_death_date, l.days_disch_to_death,
         l.curr_stay_id, l.next_hadm_id, l.next_admittime, l.days_to_next_admission,
         l.next_stay_id
  FROM diagnoses d
  LEFT JOIN (SELECT DISTINCT icd_code, icd_version, long_title FROM icd_titles) t
    ON t.icd_code = d.icd_code AND t.icd_version = d.icd_version
  LEFT JOIN labels l ON l.subject_id = d.subject_id AND l.hadm_id = d.hadm_id
), cohort AS (
  SELECT details.*, cats.cvd_coarse_category, cats.cvd_fine_category
  FROM details JOIN cats
    ON cats.icd_code = details.icd_code AND cats.icd_version = details.icd_version
  WHERE cats.cvd_coarse_category IS NOT NULL
)
, iv AS (
  SELECT DISTINCT subject_id, hadm_id, admittime, dischtime FROM cohort
), cxr_raw AS (
  SELECT *, split_part(study_time, '.', 1) AS whole FROM cxr_images
), cxr_t AS (
  SELECT *, CASE WHEN length(whole) < 6 THEN lpad(whole, 6, '0') ELSE whole END AS t6 FROM cxr_raw
), cxr AS (
  SELECT * EXCLUDE (whole, t6),
         CASE WHEN regexp_full_match(study_date, '[0-9]{8}') AND whole <> ''
                   AND regexp_full_match(t6, '[0-9]{6}')
                   AND substr(t6, 1, 2) <= '23' AND substr(t6, 3, 2) <= '59'
                   AND substr(t6, 5, 2) <= '59'
              THEN try_strptime(study_date || ' ' || t6, '%Y%m%d %H%M%S') END AS cxr_time
  FROM cxr_t
), cxr_m AS (
  SELECT x.*, iv.hadm_id FROM cxr x JOIN iv
    ON iv.subject_id = x.subject_id AND x.cxr_time BETWEEN iv.admittime AND iv.dischtime
), ecg AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(ecg_time,
                      '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                    THEN TRY_CAST(ecg_time AS TIMESTAMP) END AS ecg_time)
  FROM ecg_records
), ecg_m AS (
  SELECT e.*, iv.hadm_id FROM ecg e JOIN iv
    ON iv.subject_id = e.subject_id AND e.ecg_time BETWEEN iv.admittime AND iv.dischtime
), ecg_l AS (
  SELECT m.*, l.note_id, l.note_seq, l.charttime FROM ecg_m m
  LEFT JOIN ecg_note_links l ON l.subject_id = m.subject_id AND l.study_id = m.study_id
), echo AS (
  SELECT *, CASE WHEN regexp_full_match(study_datetime,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
            THEN TRY_CAST(study_datetime AS TIMESTAMP) END AS echo_time
  FROM echo_files
), echo_m AS (
  SELECT e.*, iv.hadm_id FROM echo e JOIN iv
    ON iv.subject_id = e.subject_id AND e.echo_time BETWEEN iv.admittime AND iv.dischtime
), cand AS (
  SELECT * FROM iv WHERE admittime IS NOT NULL AND dischtime IS NOT NULL
), nk AS (
  SELECT *, row_number() OVER () AS rid FROM notes
), tm AS (
  SELECT rid, hadm_id FROM (
    SELECT nk.rid, c.hadm_id,
           row_number() OVER (PARTITION BY nk.rid ORDER BY c.admittime, c.hadm_id) AS rn
    FROM nk JOIN cand c
      ON c.subject_id = nk.subject_id AND nk.charttime BETWEEN c.admittime AND c.dischtime)
  WHERE rn = 1
), asg AS (
  SELECT nk.*, coalesce(tm.hadm_id,
           CASE WHEN EXISTS (SELECT 1 FROM cand c WHERE c.subject_id = nk.subject_id
                             AND c.hadm_id = nk.hadm_id) THEN nk.hadm_id END) AS assigned
  FROM nk LEFT JOIN tm ON tm.rid = nk.rid
), mn AS (
  SELECT subject_id, assigned AS hadm_id, note_id, note_type, charttime, storetime, text
  FROM asg WHERE assigned IS NOT NULL
), ntext AS (
  SELECT note_id, text FROM (
    SELECT note_id, text, row_number() OVER (
             PARTITION BY note_id
             ORDER BY CASE WHEN regexp_full_match(storetime,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                      THEN TRY_CAST(storetime AS TIMESTAMP) END ASC NULLS LAST,
                      text COLLATE C) AS rn
    FROM mn) WHERE rn = 1
)
, r_note AS (
SELECT hadm_id,
  list(note_id ORDER BY charttime ASC NULLS LAST, note_id) AS matched_note_ids,
  list_sort(list_distinct(list(note_type))) AS matched_note_types,
  list(charttime ORDER BY charttime ASC NULLS LAST, note_id) AS matched_note_times,
  CAST(count(*) AS INTEGER) AS note_count, 1 AS has_note
FROM mn GROUP BY hadm_id
), r_cxr AS (
SELECT hadm_id,
  list_sort(list_distinct(list(study_id))) AS matched_cxr_study_ids,
  list_filter(list(dicom_id ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_dicom_ids,
  list_filter(list(cxr_time ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_times,
  list_filter(list(view_position ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_positions,
  list_filter(list(image_path ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_image_paths,
  list_filter(list(report_path ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_report_paths,
  list_filter(list(CAST(atelectasis AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_atelectasis,
  list_filter(list(CAST(cardiomegaly AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_cardiomegaly,
  list_filter(list(CAST(consolidation AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_consolidation,
  list_filter(list(CAST(edema AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_edema,
  list_filter(list(CAST(enlarged_cardiomediastinum AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_enlarged_cardiomediastinum,
  list_filter(list(CAST(fracture AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_fracture,
  list_filter(list(CAST(lung_lesion AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_lung_lesion,
  list_filter(list(CAST(lung_opacity AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_lung_opacity,
  list_filter(list(CAST(no_finding AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_no_finding,
  list_filter(list(CAST(pleural_effusion AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_pleural_effusion,
  list_filter(list(CAST(pleural_other AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_pleural_other,
  list_filter(list(CAST(pneumonia AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_pneumonia,
  list_filter(list(CAST(pneumothorax AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_pneumothorax,
  list_filter(list(CAST(support_devices AS INTEGER) ORDER BY cxr_time, dicom_id), lambda v: v IS NOT NULL) AS matched_cxr_support_devices,
  CAST(count(dicom_id) AS INTEGER) AS cxr_image_count,
  CAST(len(list_distinct(list(study_id))) AS INTEGER) AS cxr_study_count,
  1 AS has_cxr
FROM cxr_m GROUP BY hadm_id
), r_ecg AS (
SELECT hadm_id,
  list_sort(list_distinct(list(study_id))) AS matched_ecg_study_ids,
  list_filter(list(cart_id ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_cart_ids,
  list_filter(list(ecg_time ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_times,
  list_filter(list(path ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_waveform_paths,
  list_sort(list_distinct(list(note_id))) AS matched_ecg_linked_note_ids,
  list_sort(list_distinct(list(charttime))) AS matched_ecg_note_charttimes,
  list_filter(list(bandwidth ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_bandwidths,
  list_filter(list(filtering ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_filterings,
  list_filter(list(rr_interval ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_rr_intervals,
  list_filter(list(p_onset ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_p_onsets,
  list_filter(list(p_end ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_p_ends,
  list_filter(list(qrs_onset ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_qrs_onsets,
  list_filter(list(qrs_end ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_qrs_ends,
  list_filter(list(t_end ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_t_ends,
  list_filter(list(p_axis ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_p_axis,
  list_filter(list(qrs_axis ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_qrs_axis,
  list_filter(list(t_axis ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_t_axis,
  list_filter(list(report_0 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_0,
  list_filter(list(report_1 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_1,
  list_filter(list(report_2 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_2,
  list_filter(list(report_3 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_3,
  list_filter(list(report_4 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_4,
  list_filter(list(report_5 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_5,
  list_filter(list(report_6 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_6,
  list_filter(list(report_7 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_7,
  list_filter(list(report_8 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_8,
  list_filter(list(report_9 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_9,
  list_filter(list(report_10 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_10,
  list_filter(list(report_11 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_11,
  list_filter(list(report_12 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_12,
  list_filter(list(report_13 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_13,
  list_filter(list(report_14 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_14,
  list_filter(list(report_15 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_15,
  list_filter(list(report_16 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_16,
  list_filter(list(report_17 ORDER BY ecg_time, study_id), lambda v: v IS NOT NULL) AS matched_ecg_report_17,
  CAST(count(cart_id) AS INTEGER) AS ecg_count, 1 AS has_ecg
FROM ecg_l GROUP BY hadm_id
), r_echo AS (
SELECT hadm_id,
  list_sort(list_distinct(list(study_id))) AS matched_echo_study_ids,
  list_sort(list_distinct(list(echo_time))) AS matched_echo_study_times,
  list_sort(list_distinct(list(note_id))) AS matched_echo_linked_note_ids,
  list_sort(list_distinct(list(note_charttime))) AS matched_echo_note_charttimes,
  list_filter(list(dicom_filepath ORDER BY echo_time, study_id, dicom_filepath), lambda v: v IS NOT NULL)
    AS matched_echo_dicom_paths,
  CAST(len(list_distinct(list(study_id))) AS INTEGER) AS echo_study_count,
  CAST(count(dicom_filepath) AS INTEGER) AS echo_dicom_count,
  1 AS has_echo
FROM echo_m GROUP BY hadm_id
), allm AS (
SELECT c.*,
       coalesce(n.matched_note_ids, []) AS matched_note_ids,
       coalesce(n.matched_note_types, []) AS matched_note_types,
       coalesce(n.matched_note_times, []) AS matched_note_times,
       CAST(coalesce(n.note_count, 0) AS INTEGER) AS note_count,
       CAST(coalesce(n.has_note, 0) AS INTEGER) AS has_note,
       coalesce(x.matched_cxr_study_ids, []) AS matched_cxr_study_ids,
       coalesce(x.matched_cxr_dicom_ids, []) AS matched_cxr_dicom_ids,
       coalesce(x.matched_cxr_times, []) AS matched_cxr_times,
       coalesce(x.matched_cxr_positions, []) AS matched_cxr_positions,
       coalesce(x.matched_cxr_image_paths, []) AS matched_cxr_image_paths,
       coalesce(x.matched_cxr_report_paths, []) AS matched_cxr_report_paths,
       coalesce(x.matched_cxr_atelectasis, []) AS matched_cxr_atelectasis,
       coalesce(x.matched_cxr_cardiomegaly, []) AS matched_cxr_cardiomegaly,
       coalesce(x.matched_cxr_consolidation, []) AS matched_cxr_consolidation,
       coalesce(x.matched_cxr_edema, []) AS matched_cxr_edema,
       coalesce(x.matched_cxr_enlarged_cardiomediastinum, []) AS matched_cxr_enlarged_cardiomediastinum,
       coalesce(x.matched_cxr_fracture, []) AS matched_cxr_fracture,
       coalesce(x.matched_cxr_lung_lesion, []) AS matched_cxr_lung_lesion,
       coalesce(x.matched_cxr_lung_opacity, []) AS matched_cxr_lung_opacity,
       coalesce(x.matched_cxr_no_finding, []) AS matched_cxr_no_finding,
       coalesce(x.matched_cxr_pleural_effusion, []) AS matched_cxr_pleural_effusion,
       coalesce(x.matched_cxr_pleural_other, []) AS matched_cxr_pleural_other,
       coalesce(x.matched_cxr_pneumonia, []) AS matched_cxr_pneumonia,
       coalesce(x.matched_cxr_pneumothorax, []) AS matched_cxr_pneumothorax,
       coalesce(x.matched_cxr_support_devices, []) AS matched_cxr_support_devices,
       CAST(coalesce(x.cxr_image_count, 0) AS INTEGER) AS cxr_image_count,
       CAST(coalesce(x.cxr_study_count, 0) AS INTEGER) AS cxr_study_count,
       CAST(coalesce(x.has_cxr, 0) AS INTEGER) AS has_cxr,
       coalesce(e.matched_ecg_study_ids, []) AS matched_ecg_study_ids,
       coalesce(e.matched_ecg_cart_ids, []) AS matched_ecg_cart_ids,
       coalesce(e.matched_ecg_times, []) AS matched_ecg_times,
       coalesce(e.matched_ecg_waveform_paths, []) AS matched_ecg_waveform_paths,
       coalesce(e.matched_ecg_linked_note_ids, []) AS matched_ecg_linked_note_ids,
       coalesce(e.matched_ecg_note_charttimes, []) AS matched_ecg_note_charttimes,
       coalesce(e.matched_ecg_bandwidths, []) AS matched_ecg_bandwidths,
       coalesce(e.matched_ecg_filterings, []) AS matched_ecg_filterings,
       coalesce(e.matched_ecg_rr_intervals, []) AS matched_ecg_rr_intervals,
       coalesce(e.matched_ecg_p_onsets, []) AS matched_ecg_p_onsets,
       coalesce(e.matched_ecg_p_ends, []) AS matched_ecg_p_ends,
       coalesce(e.matched_ecg_qrs_onsets, []) AS matched_ecg_qrs_onsets,
       coalesce(e.matched_ecg_qrs_ends, []) AS matched_ecg_qrs_ends,
       coalesce(e.matched_ecg_t_ends, []) AS matched_ecg_t_ends,
       coalesce(e.matched_ecg_p_axis, []) AS matched_ecg_p_axis,
       coalesce(e.matched_ecg_qrs_axis, []) AS matched_ecg_qrs_axis,
       coalesce(e.matched_ecg_t_axis, []) AS matched_ecg_t_axis,
       coalesce(e.matched_ecg_report_0, []) AS matched_ecg_report_0,
       coalesce(e.matched_ecg_report_1, []) AS matched_ecg_report_1,
       coalesce(e.matched_ecg_report_2, []) AS matched_ecg_report_2,
       coalesce(e.matched_ecg_report_3, []) AS matched_ecg_report_3,
       coalesce(e.matched_ecg_report_4, []) AS matched_ecg_report_4,
       coalesce(e.matched_ecg_report_5, []) AS matched_ecg_report_5,
       coalesce(e.matched_ecg_report_6, []) AS matched_ecg_report_6,
       coalesce(e.matched_ecg_report_7, []) AS matched_ecg_report_7,
       coalesce(e.matched_ecg_report_8, []) AS matched_ecg_report_8,
       coalesce(e.matched_ecg_report_9, []) AS matched_ecg_report_9,
       coalesce(e.matched_ecg_report_10, []) AS matched_ecg_report_10,
       coalesce(e.matched_ecg_report_11, []) AS matched_ecg_report_11,
       coalesce(e.matched_ecg_report_12, []) AS matched_ecg_report_12,
       coalesce(e.matched_ecg_report_13, []) AS matched_ecg_report_13,
       coalesce(e.matched_ecg_report_14, []) AS matched_ecg_report_14,
       coalesce(e.matched_ecg_report_15, []) AS matched_ecg_report_15,
       coalesce(e.matched_ecg_report_16, []) AS matched_ecg_report_16,
       coalesce(e.matched_ecg_report_17, []) AS matched_ecg_report_17,
       CAST(coalesce(e.ecg_count, 0) AS INTEGER) AS ecg_count,
       CAST(coalesce(e.has_ecg, 0) AS INTEGER) AS has_ecg,
       coalesce(h.matched_echo_study_ids, []) AS matched_echo_study_ids,
       coalesce(h.matched_echo_study_times, []) AS matched_echo_study_times,
       coalesce(h.matched_echo_linked_note_ids, []) AS matched_echo_linked_note_ids,
       coalesce(h.matched_echo_note_charttimes, []) AS matched_echo_note_charttimes,
       coalesce(h.matched_echo_dicom_paths, []) AS matched_echo_dicom_paths,
       CAST(coalesce(h.echo_study_count, 0) AS INTEGER) AS echo_study_count,
       CAST(coalesce(h.echo_dicom_count, 0) AS INTEGER) AS echo_dicom_count,
       CAST(coalesce(h.has_echo, 0) AS INTEGER) AS has_echo
FROM cohort c
LEFT JOIN r_note n ON n.hadm_id = c.hadm_id
LEFT JOIN r_cxr x ON x.hadm_id = c.hadm_id
LEFT JOIN r_ecg e ON e.hadm_id = c.hadm_id
LEFT JOIN r_echo h ON h.hadm_id = c.hadm_id
), s_notes AS (
SELECT c.*,
       coalesce(n.matched_note_ids, []) AS matched_note_ids,
       coalesce(n.matched_note_types, []) AS matched_note_types,
       coalesce(n.matched_note_times, []) AS matched_note_times,
       CAST(coalesce(n.note_count, 0) AS INTEGER) AS note_count,
       CAST(coalesce(n.has_note, 0) AS INTEGER) AS has_note
FROM cohort c
LEFT JOIN r_note n ON n.hadm_id = c.hadm_id
), s_cxr AS (
SELECT c.*,
       coalesce(n.matched_note_ids, []) AS matched_note_ids,
       coalesce(n.matched_note_types, []) AS matched_note_types,
       coalesce(n.matched_note_times, []) AS matched_note_times,
       CAST(coalesce(n.note_count, 0) AS INTEGER) AS note_count,
       CAST(coalesce(n.has_note, 0) AS INTEGER) AS has_note,
       coalesce(x.matched_cxr_study_ids, []) AS matched_cxr_study_ids,
       coalesce(x.matched_cxr_dicom_ids, []) AS matched_cxr_dicom_ids,
       coalesce(x.matched_cxr_times, []) AS matched_cxr_times,
       coalesce(x.matched_cxr_positions, []) AS matched_cxr_positions,
       coalesce(x.matched_cxr_image_paths, []) AS matched_cxr_image_paths,
       coalesce(x.matched_cxr_report_paths, []) AS matched_cxr_report_paths,
       coalesce(x.matched_cxr_atelectasis, []) AS matched_cxr_atelectasis,
       coalesce(x.matched_cxr_cardiomegaly, []) AS matched_cxr_cardiomegaly,
       coalesce(x.matched_cxr_consolidation, []) AS matched_cxr_consolidation,
       coalesce(x.matched_cxr_edema, []) AS matched_cxr_edema,
       coalesce(x.matched_cxr_enlarged_cardiomediastinum, []) AS matched_cxr_enlarged_cardiomediastinum,
       coalesce(x.matched_cxr_fracture, []) AS matched_cxr_fracture,
       coalesce(x.matched_cxr_lung_lesion, []) AS matched_cxr_lung_lesion,
       coalesce(x.matched_cxr_lung_opacity, []) AS matched_cxr_lung_opacity,
       coalesce(x.matched_cxr_no_finding, []) AS matched_cxr_no_finding,
       coalesce(x.matched_cxr_pleural_effusion, []) AS matched_cxr_pleural_effusion,
       coalesce(x.matched_cxr_pleural_other, []) AS matched_cxr_pleural_other,
       coalesce(x.matched_cxr_pneumonia, []) AS matched_cxr_pneumonia,
       coalesce(x.matched_cxr_pneumothorax, []) AS matched_cxr_pneumothorax,
       coalesce(x.matched_cxr_support_devices, []) AS matched_cxr_support_devices,
       CAST(coalesce(x.cxr_image_count, 0) AS INTEGER) AS cxr_image_count,
       CAST(coalesce(x.cxr_study_count, 0) AS INTEGER) AS cxr_study_count,
       CAST(coalesce(x.has_cxr, 0) AS INTEGER) AS has_cxr
FROM cohort c
LEFT JOIN r_note n ON n.hadm_id = c.hadm_id
LEFT JOIN r_cxr x ON x.hadm_id = c.hadm_id
), s_ecg AS (
SELECT c.*,
       coalesce(n.matched_note_ids, []) AS matched_note_ids,
       coalesce(n.matched_note_types, []) AS matched_note_types,
       coalesce(n.matched_note_times, []) AS matched_note_times,
       CAST(coalesce(n.note_count, 0) AS INTEGER) AS note_count,
       CAST(coalesce(n.has_note, 0) AS INTEGER) AS has_note,
       coalesce(x.matched_cxr_study_ids, []) AS matched_cxr_study_ids,
       coalesce(x.matched_cxr_dicom_ids, []) AS matched_cxr_dicom_ids,
       coalesce(x.matched_cxr_times, []) AS matched_cxr_times,
       coalesce(x.matched_cxr_positions, []) AS matched_cxr_positions,
       coalesce(x.matched_cxr_image_paths, []) AS matched_cxr_image_paths,
       coalesce(x.matched_cxr_report_paths, []) AS matched_cxr_report_paths,
       coalesce(x.matched_cxr_atelectasis, []) AS matched_cxr_atelectasis,
       coalesce(x.matched_cxr_cardiomegaly, []) AS matched_cxr_cardiomegaly,
       coalesce(x.matched_cxr_consolidation, []) AS matched_cxr_consolidation,
       coalesce(x.matched_cxr_edema, []) AS matched_cxr_edema,
       coalesce(x.matched_cxr_enlarged_cardiomediastinum, []) AS matched_cxr_enlarged_cardiomediastinum,
       coalesce(x.matched_cxr_fracture, []) AS matched_cxr_fracture,
       coalesce(x.matched_cxr_lung_lesion, []) AS matched_cxr_lung_lesion,
       coalesce(x.matched_cxr_lung_opacity, []) AS matched_cxr_lung_opacity,
       coalesce(x.matched_cxr_no_finding, []) AS matched_cxr_no_finding,
       coalesce(x.matched_cxr_pleural_effusion, []) AS matched_cxr_pleural_effusion,
       coalesce(x.matched_cxr_pleural_other, []) AS matched_cxr_pleural_other,
       coalesce(x.matched_cxr_pneumonia, []) AS matched_cxr_pneumonia,
       coalesce(x.matched_cxr_pneumothorax, []) AS matched_cxr_pneumothorax,
       coalesce(x.matched_cxr_support_devices, []) AS matched_cxr_support_devices,
       CAST(coalesce(x.cxr_image_count, 0) AS INTEGER) AS cxr_image_count,
       CAST(coalesce(x.cxr_study_count, 0) AS INTEGER) AS cxr_study_count,
       CAST(coalesce(x.has_cxr, 0) AS INTEGER) AS has_cxr,
       coalesce(e.matched_ecg_study_ids, []) AS matched_ecg_study_ids,
       coalesce(e.matched_ecg_cart_ids, []) AS matched_ecg_cart_ids,
       coalesce(e.matched_ecg_times, []) AS matched_ecg_times,
       coalesce(e.matched_ecg_waveform_paths, []) AS matched_ecg_waveform_paths,
       coalesce(e.matched_ecg_linked_note_ids, []) AS matched_ecg_linked_note_ids,
       coalesce(e.matched_ecg_note_charttimes, []) AS matched_ecg_note_charttimes,
       coalesce(e.matched_ecg_bandwidths, []) AS matched_ecg_bandwidths,
       coalesce(e.matched_ecg_filterings, []) AS matched_ecg_filterings,
       coalesce(e.matched_ecg_rr_intervals, []) AS matched_ecg_rr_intervals,
       coalesce(e.matched_ecg_p_onsets, []) AS matched_ecg_p_onsets,
       coalesce(e.matched_ecg_p_ends, []) AS matched_ecg_p_ends,
       coalesce(e.matched_ecg_qrs_onsets, []) AS matched_ecg_qrs_onsets,
       coalesce(e.matched_ecg_qrs_ends, []) AS matched_ecg_qrs_ends,
       coalesce(e.matched_ecg_t_ends, []) AS matched_ecg_t_ends,
       coalesce(e.matched_ecg_p_axis, []) AS matched_ecg_p_axis,
       coalesce(e.matched_ecg_qrs_axis, []) AS matched_ecg_qrs_axis,
       coalesce(e.matched_ecg_t_axis, []) AS matched_ecg_t_axis,
       coalesce(e.matched_ecg_report_0, []) AS matched_ecg_report_0,
       coalesce(e.matched_ecg_report_1, []) AS matched_ecg_report_1,
       coalesce(e.matched_ecg_report_2, []) AS matched_ecg_report_2,
       coalesce(e.matched_ecg_report_3, []) AS matched_ecg_report_3,
       coalesce(e.matched_ecg_report_4, []) AS matched_ecg_report_4,
       coalesce(e.matched_ecg_report_5, []) AS matched_ecg_report_5,
       coalesce(e.matched_ecg_report_6, []) AS matched_ecg_report_6,
       coalesce(e.matched_ecg_report_7, []) AS matched_ecg_report_7,
       coalesce(e.matched_ecg_report_8, []) AS matched_ecg_report_8,
       coalesce(e.matched_ecg_report_9, []) AS matched_ecg_report_9,
       coalesce(e.matched_ecg_report_10, []) AS matched_ecg_report_10,
       coalesce(e.matched_ecg_report_11, []) AS matched_ecg_report_11,
       coalesce(e.matched_ecg_report_12, []) AS matched_ecg_report_12,
       coalesce(e.matched_ecg_report_13, []) AS matched_ecg_report_13,
       coalesce(e.matched_ecg_report_14, []) AS matched_ecg_report_14,
       coalesce(e.matched_ecg_report_15, []) AS matched_ecg_report_15,
       coalesce(e.matched_ecg_report_16, []) AS matched_ecg_report_16,
       coalesce(e.matched_ecg_report_17, []) AS matched_ecg_report_17,
       CAST(coalesce(e.ecg_count, 0) AS INTEGER) AS ecg_count,
       CAST(coalesce(e.has_ecg, 0) AS INTEGER) AS has_ecg
FROM cohort c
LEFT JOIN r_note n ON n.hadm_id = c.hadm_id
LEFT JOIN r_cxr x ON x.hadm_id = c.hadm_id
LEFT JOIN r_ecg e ON e.hadm_id = c.hadm_id
)
SELECT 'admissions' AS stage, count(*) AS records, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS subjects FROM admissions
UNION ALL
SELECT 'diagnosis_label_details' AS stage, count(*) AS records, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS subjects FROM details
UNION ALL
SELECT 'cardiovascular_cohort' AS stage, count(*) AS records, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS subjects FROM cohort
UNION ALL
SELECT 'cohort_with_notes' AS stage, count(*) AS records, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS subjects FROM s_notes
UNION ALL
SELECT 'cohort_with_cxr' AS stage, count(*) AS records, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS subjects FROM s_cxr
UNION ALL
SELECT 'cohort_with_ecg' AS stage, count(*) AS records, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS subjects FROM s_ecg
UNION ALL
SELECT 'cohort_with_all_modalities' AS stage, count(*) AS records, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS subjects FROM allm
UNION ALL
SELECT 'multimodal_training_labels' AS stage, count(*) AS records, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS subjects FROM (SELECT * FROM allm WHERE has_note = 1 OR has_cxr = 1 OR has_ecg = 1 OR has_echo = 1)
