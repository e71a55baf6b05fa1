, exploded AS (
    SELECT experiment_id, channel, unnest(samples) AS value,
        unnest(range(len(samples))) AS sample_idx
    FROM checked WHERE n_files = 1
)
SELECT experiment_id, channel, CAST(sample_idx AS BIGINT) AS sample_idx, value FROM exploded
