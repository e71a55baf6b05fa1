WITH base AS (
    SELECT experiment_id, max(label) AS label FROM predictions
    WHERE model = 'gaussian_glm' GROUP BY experiment_id
),
ranked AS (
    SELECT experiment_id, label,
        CAST(row_number() OVER (ORDER BY label, experiment_id) - 1 AS BIGINT) AS x
    FROM base
),
best AS (
    SELECT experiment_id,
        max(prediction) FILTER (WHERE model = 'gaussian_glm') AS gaussian_glm,
        max(prediction) FILTER (WHERE model = 'tree_depth3') AS tree_depth3,
        max(prediction) FILTER (WHERE model = 'tree_depth4') AS tree_depth4,
        max(prediction) FILTER (WHERE model = 'tree_depth5') AS tree_depth5
    FROM predictions GROUP BY experiment_id
),
wide AS (
    SELECT r.x, r.label, b.gaussian_glm, b.tree_depth3, b.tree_depth4, b.tree_depth5
    FROM ranked r LEFT JOIN best b ON r.experiment_id = b.experiment_id
)
SELECT x, 'label' AS series, label AS value FROM wide
UNION ALL SELECT x, 'gaussian_glm', gaussian_glm FROM wide
UNION ALL SELECT x, 'tree_depth3', tree_depth3 FROM wide
UNION ALL SELECT x, 'tree_depth4', tree_depth4 FROM wide
UNION ALL SELECT x, 'tree_depth5', tree_depth5 FROM wide
