-- Counts of report files that are missing, empty, undecodable, CRLF or unreferenced.
WITH refs AS (SELECT DISTINCT report_path AS path FROM cxr_images WHERE report_path IS NOT NULL),
f AS (SELECT path, content, octet_length(content) AS size, TRY(decode(content)) AS txt
      FROM report_files)
SELECT (SELECT count(*) FROM refs) AS referenced_paths,
       (SELECT count(*) FROM refs r WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.path = r.path))
         AS missing,
       (SELECT count(*) FROM refs r JOIN f ON f.path = r.path WHERE f.size = 0) AS empty,
       (SELECT count(*) FROM refs r JOIN f ON f.path = r.path WHERE f.size > 0 AND f.txt IS NULL)
         AS undecodable,
       (SELECT count(*) FROM refs r JOIN f ON f.path = r.path
         WHERE f.txt IS NOT NULL AND contains(f.txt, chr(13))) AS crlf,
       (SELECT count(*) FROM f WHERE NOT EXISTS (SELECT 1 FROM refs r WHERE r.path = f.path))
         AS orphan_files
