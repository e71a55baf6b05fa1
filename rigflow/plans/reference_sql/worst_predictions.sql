WITH t AS (
    SELECT DISTINCT model, experiment_id, label, prediction, abs(label - prediction) AS abs_error
    FROM predictions
),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY model ORDER BY abs_error DESC, experiment_id, prediction, label) AS rank
    FROM t WHERE abs_error IS NOT NULL AND NOT isnan(abs_error)
)
SELECT model, CAST(rank AS INTEGER) AS rank, experiment_id, label, prediction, abs_error
FROM r WHERE rank <= 10
