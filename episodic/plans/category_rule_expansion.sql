-- The rule table as ordered code ranges, one row per rule, version and alternative.
WITH cells AS (
  SELECT level, internal_code, priority, 9 AS icd_version, icd9_code AS cell FROM category_rules
  UNION ALL
  SELECT level, internal_code, priority, 10, icd10_code FROM category_rules
), parts AS (
  SELECT level, internal_code, priority, icd_version,
         unnest(range(len(string_split(cell, '/')))) AS alt_index,
         unnest(string_split(cell, '/')) AS raw_part
  FROM cells WHERE cell IS NOT NULL
), trimmed AS (
  SELECT *, regexp_replace(raw_part, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS part FROM parts
), pieces AS (
  SELECT *, CASE WHEN contains(part, '–') THEN string_split(part, '–')
                 WHEN contains(part, '-') THEN string_split(part, '-')
                 ELSE [part] END AS p
  FROM trimmed WHERE part <> ''
)
SELECT level, internal_code, CAST(priority AS INTEGER) AS priority,
       CAST(icd_version AS INTEGER) AS icd_version, CAST(alt_index AS INTEGER) AS alt_index,
       upper(replace(regexp_replace(p[1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '.', '')) AS range_min,
       upper(replace(regexp_replace(p[-1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '.', '')) AS range_max
FROM pieces
