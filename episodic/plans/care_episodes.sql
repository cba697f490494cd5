WITH stays AS (
    SELECT subject_id, hadm_id, admittime, greatest(admittime, coalesce(dischtime, admittime)) AS stay_end
    FROM admissions
), marked AS (
    SELECT *, max(stay_end) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM stays
), numbered AS (
    SELECT *, sum(CASE WHEN reached IS NULL OR admittime > reached THEN 1 ELSE 0 END)
        OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id ROWS UNBOUNDED PRECEDING) AS episode
    FROM marked
), episodes AS (
    SELECT subject_id, min(admittime) AS episode_start, max(stay_end) AS episode_end,
           list(hadm_id ORDER BY admittime, hadm_id) AS hadm_ids
    FROM numbered GROUP BY subject_id, episode
), gaps AS (
    SELECT *, (epoch_us(lead(episode_start) OVER (PARTITION BY subject_id ORDER BY episode_start))
               - epoch_us(episode_end)) / 86400000000.0::DOUBLE AS days_to_next_episode
    FROM episodes
)
SELECT subject_id, episode_start, episode_end, hadm_ids, days_to_next_episode,
       CASE WHEN days_to_next_episode <= 30 THEN 1 ELSE 0 END AS readmission_30d
FROM gaps
