-- Pairs of admissions of one patient whose closed stays overlap.
SELECT a.subject_id, a.hadm_id, b.hadm_id AS other_hadm_id,
       greatest(a.admittime, b.admittime) AS overlap_start,
       least(a.dischtime, b.dischtime) AS overlap_end
FROM admissions a JOIN admissions b
  ON a.subject_id = b.subject_id AND a.hadm_id < b.hadm_id
WHERE a.admittime IS NOT NULL AND a.dischtime IS NOT NULL
  AND b.admittime IS NOT NULL AND b.dischtime IS NOT NULL
  AND greatest(a.admittime, b.admittime) <= least(a.dischtime, b.dischtime)
