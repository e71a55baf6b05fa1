SELECT experiment_id, max(label) AS label,
    max(prediction) FILTER (WHERE model = 'tree_depth3') AS tree_depth3,
    max(prediction) FILTER (WHERE model = 'tree_depth4') AS tree_depth4,
    max(prediction) FILTER (WHERE model = 'tree_depth5') AS tree_depth5,
    max(prediction) FILTER (WHERE model = 'gaussian_glm') AS gaussian_glm,
    max(prediction) FILTER (WHERE model = 'ridge') AS ridge,
    max(prediction) FILTER (WHERE model = 'lasso') AS lasso,
    max(prediction) FILTER (WHERE model = 'weighted_ls') AS weighted_ls
FROM predictions
GROUP BY experiment_id
