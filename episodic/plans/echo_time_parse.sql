-- Parsed study time of every echo file row.
SELECT subject_id, study_id, dicom_filepath,
       CASE WHEN regexp_full_match(study_datetime,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
            THEN TRY_CAST(study_datetime AS TIMESTAMP) END AS echo_time
FROM echo_files
