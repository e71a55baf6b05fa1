, named AS (
    SELECT DISTINCT experiment_id FROM flow_labels WHERE experiment_id IS NOT NULL
),
present AS (
    SELECT experiment_id FROM pos
    WHERE channel IN ('Sensor3', 'Sensor4') AND experiment_id IN (SELECT experiment_id FROM named)
    GROUP BY experiment_id HAVING count(DISTINCT channel) = 2
),
pairs AS (
    SELECT x.experiment_id, x.value AS xv, y.value AS yv
    FROM pos x JOIN pos y
      ON x.experiment_id = y.experiment_id AND x.sample_idx = y.sample_idx
     AND x.channel = 'Sensor3' AND y.channel = 'Sensor4'
),
stats AS (
    SELECT experiment_id, count(*) AS n,
        bool_and(xv IS NOT NULL AND isfinite(xv) AND yv IS NOT NULL AND isfinite(yv)) AS all_ok,
        covar_samp(xv, yv) AS cov
    FROM pairs GROUP BY experiment_id
),
joined AS (
    SELECT p.experiment_id, coalesce(s.n, 0) AS n,
        CASE WHEN s.n >= 2 AND s.all_ok THEN s.cov END AS covariance
    FROM present p LEFT JOIN stats s ON p.experiment_id = s.experiment_id
)
SELECT experiment_id, CAST(n AS BIGINT) AS n, covariance,
    CASE WHEN abs(covariance) <= 1 THEN acos(covariance) END AS phase_delta
FROM joined
