-- Parsed recording time of every ECG.
SELECT study_id, subject_id,
       CASE WHEN regexp_full_match(ecg_time,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
            THEN TRY_CAST(ecg_time AS TIMESTAMP) END AS ecg_time
FROM ecg_records
