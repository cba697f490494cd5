-- Labelled diagnoses whose code has a coarse cardiovascular category.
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
SELECT * FROM cohort
