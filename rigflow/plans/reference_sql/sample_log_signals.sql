SELECT experiment_id, channel, CAST(count(*) AS BIGINT) AS n_samples,
    min(sample_idx) AS first_idx, max(sample_idx) AS last_idx,
    list(value ORDER BY sample_idx) AS samples,
    bool_and(value IS NOT NULL AND isfinite(value)) AS valid
FROM pos
GROUP BY experiment_id, channel
