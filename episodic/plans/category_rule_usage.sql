WITH codes AS (
    SELECT icd_code, icd_version, count(*) AS n, upper(replace(icd_code, '.', '')) AS clean FROM diagnoses GROUP BY ALL
), covered AS (
    SELECT internal_code, count(*) AS covered_codes, sum(n) AS covered_diagnoses
    FROM (SELECT DISTINCT r.internal_code, c.icd_code, c.icd_version, c.n
          FROM {{category_rule_expansion}} r JOIN codes c
            ON r.icd_version = c.icd_version AND r.range_min <> '' AND length(c.clean) >= 3
           AND left(c.clean, length(r.range_min)) BETWEEN r.range_min AND r.range_max)
    GROUP BY internal_code
), assigned AS (
    SELECT level, category, sum(n) AS assigned_diagnoses
    FROM (SELECT 'coarse' AS level, cvd_coarse_category AS category, icd_code, icd_version FROM {{code_categories}}
          UNION ALL SELECT 'fine', cvd_fine_category, icd_code, icd_version FROM {{code_categories}}) g
    JOIN codes c ON c.icd_code IS NOT DISTINCT FROM g.icd_code AND c.icd_version IS NOT DISTINCT FROM g.icd_version
    GROUP BY level, category
)
SELECT r.level, r.internal_code, r.priority, coalesce(covered_codes, 0) AS covered_codes,
       CAST(coalesce(covered_diagnoses, 0) AS BIGINT) AS covered_diagnoses,
       CAST(coalesce(assigned_diagnoses, 0) AS BIGINT) AS assigned_diagnoses
FROM category_rules r LEFT JOIN covered c ON c.internal_code = r.internal_code
LEFT JOIN assigned a ON a.level = r.level AND a.category = r.internal_code
