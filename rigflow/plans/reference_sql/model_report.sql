WITH d AS (
    SELECT DISTINCT * FROM predictions
),
m AS (
    SELECT model, count(*) AS n,
        avg(abs(label - prediction)) AS mae,
        avg((label - prediction) * (label - prediction)) AS mse,
        var_pop(label) AS var_label
    FROM d GROUP BY model
)
SELECT model, n, mae, sqrt(mse) AS rmse, mse,
    CASE WHEN var_label <> 0 THEN 1 - mse / var_label END AS r2
FROM m
