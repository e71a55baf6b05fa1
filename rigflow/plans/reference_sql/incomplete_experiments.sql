, per_exp AS (
    SELECT experiment_id, CAST(count(*) AS INTEGER) AS n_channels,
        CAST(count(*) FILTER (WHERE valid) AS INTEGER) AS n_valid
    FROM checked GROUP BY experiment_id
),
labelled AS (
    SELECT DISTINCT experiment_id FROM flow_labels
    WHERE experiment_id IS NOT NULL AND label IS NOT NULL
)
SELECT p.experiment_id, p.n_channels, p.n_valid, l.experiment_id IS NOT NULL AS has_label
FROM per_exp p LEFT JOIN labelled l ON p.experiment_id = l.experiment_id
WHERE p.n_valid < 4 OR l.experiment_id IS NULL
