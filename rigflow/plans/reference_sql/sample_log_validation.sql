WITH raw AS (
    SELECT experiment_id, channel, count(*) AS n_rows FROM sample_log GROUP BY experiment_id, channel
),
rows_ AS (
    SELECT DISTINCT experiment_id, channel, sample_idx, value, logged_at FROM sample_log
),
later AS (
    SELECT *, min(logged_at) OVER (
        PARTITION BY experiment_id, channel ORDER BY sample_idx DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min
    FROM rows_
),
row_stats AS (
    SELECT experiment_id, channel, count(*) AS n_distinct,
        sum(CASE WHEN value IS NULL OR NOT isfinite(value) THEN 1 ELSE 0 END) AS n_bad,
        sum(CASE WHEN logged_at > later_min THEN 1 ELSE 0 END) AS n_late
    FROM later GROUP BY experiment_id, channel
),
pos AS (
    SELECT experiment_id, channel, sample_idx,
        count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
    FROM rows_ GROUP BY experiment_id, channel, sample_idx
),
pos_stats AS (
    SELECT experiment_id, channel, count(*) AS n_positions, max(sample_idx) AS max_idx,
        sum(CASE WHEN n_values > 1 THEN 1 ELSE 0 END) AS n_conflicts
    FROM pos GROUP BY experiment_id, channel
)
SELECT r.experiment_id, r.channel, r.n_rows, r.n_rows - s.n_distinct AS n_repeats,
    p.n_positions, p.max_idx + 1 - p.n_positions AS n_missing,
    CAST(p.n_conflicts AS BIGINT) AS n_conflicts, CAST(s.n_bad AS BIGINT) AS n_bad,
    CAST(s.n_late AS BIGINT) AS n_late
FROM raw r
JOIN row_stats s ON r.experiment_id = s.experiment_id AND r.channel = s.channel
JOIN pos_stats p ON r.experiment_id = p.experiment_id AND r.channel = p.channel
