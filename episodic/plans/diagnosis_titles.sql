-- Each diagnosis with the title of exactly its (code, version).
SELECT d.subject_id, d.hadm_id, d.seq_num, d.icd_code, d.icd_version, t.long_title
FROM diagnoses d
LEFT JOIN (SELECT DISTINCT icd_code, icd_version, long_title FROM icd_titles) t
  ON t.icd_code = d.icd_code AND t.icd_version = d.icd_version
