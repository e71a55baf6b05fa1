, named AS (
    SELECT DISTINCT experiment_id FROM flow_labels WHERE experiment_id IS NOT NULL
)
SELECT experiment_id, channel, CAST(n_files AS INTEGER) AS n_files,
    CAST(CASE WHEN n_files = 1 THEN len(tokens) END AS INTEGER) AS n_samples
FROM checked WHERE experiment_id IN (SELECT experiment_id FROM named)
