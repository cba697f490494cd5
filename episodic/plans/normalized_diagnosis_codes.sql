-- Each diagnosis with its cleaned code and three-character prefix.
SELECT subject_id, hadm_id, seq_num, icd_code, icd_version,
       upper(replace(icd_code, '.', '')) AS clean_code,
       CASE WHEN length(upper(replace(icd_code, '.', ''))) >= 3
            THEN substr(upper(replace(icd_code, '.', '')), 1, 3) END AS code_prefix
FROM diagnoses
