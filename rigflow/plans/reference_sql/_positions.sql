-- Shared step: one row per logged position; a position holding more than one
-- distinct value (NULL counting as a value) has a NULL value.
WITH pos AS (
    SELECT experiment_id, channel, sample_idx,
        count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct_values,
        CASE WHEN count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) = 1
             THEN any_value(value) END AS value
    FROM sample_log
    GROUP BY experiment_id, channel, sample_idx
)
