-- Coarse and fine category of every distinct (code, version) by first-matching rule.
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
)
SELECT icd_code, icd_version, cvd_coarse_category, cvd_fine_category FROM cats
