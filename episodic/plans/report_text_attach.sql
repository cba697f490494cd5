-- Text of the report file of every X-ray study.
SELECT p.report_path,
       CASE WHEN f.content IS NULL THEN NULL
            WHEN TRY(decode(f.content)) IS NULL THEN NULL
            ELSE replace(replace(decode(f.content), chr(13) || chr(10), chr(10)), chr(13), chr(10))
       END AS report_text
FROM (SELECT DISTINCT report_path FROM cxr_images WHERE report_path IS NOT NULL) p
LEFT JOIN report_files f ON f.path = p.report_path
