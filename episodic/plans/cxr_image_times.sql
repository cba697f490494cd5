-- Acquisition time of every X-ray image from its DICOM date and time text.
WITH r AS (SELECT *, split_part(study_time, '.', 1) AS whole FROM cxr_images),
t AS (SELECT *, CASE WHEN length(whole) < 6 THEN lpad(whole, 6, '0') ELSE whole END AS t6 FROM r)
SELECT dicom_id, subject_id, study_id,
       CASE WHEN regexp_full_match(study_date, '[0-9]{8}') AND whole <> ''
                 AND regexp_full_match(t6, '[0-9]{6}')
                 AND substr(t6, 1, 2) <= '23' AND substr(t6, 3, 2) <= '59'
                 AND substr(t6, 5, 2) <= '59'
            THEN try_strptime(study_date || ' ' || t6, '%Y%m%d %H%M%S') END AS cxr_time
FROM t
