SELECT experiment_id, channel, count(*) AS n_samples,
    CASE WHEN bool_and(n_distinct_values = 1 AND value IS NOT NULL AND isfinite(value))
         THEN sum(value) / count(*) END AS mean
FROM pos
GROUP BY experiment_id, channel
