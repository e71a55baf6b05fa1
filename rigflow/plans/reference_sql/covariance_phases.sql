, named AS (
    SELECT DISTINCT experiment_id FROM flow_labels WHERE experiment_id IS NOT NULL
),
xy AS (
    SELECT x.experiment_id, x.samples AS xs, y.samples AS ys, x.valid AND y.valid AS both_valid
    FROM checked x JOIN checked y
      ON x.experiment_id = y.experiment_id AND x.channel = 'Sensor3' AND y.channel = 'Sensor4'
    WHERE x.experiment_id IN (SELECT experiment_id FROM named)
),
sized AS (
    SELECT *, least(len(xs), len(ys)) AS n FROM xy
),
pairs AS (
    SELECT experiment_id, unnest(xs[1:n]) AS xv, unnest(ys[1:n]) AS yv
    FROM sized WHERE both_valid AND n >= 2
),
c AS (
    SELECT experiment_id, covar_samp(xv, yv) AS covariance FROM pairs GROUP BY experiment_id
)
SELECT s.experiment_id, CAST(s.n AS BIGINT) AS n, c.covariance,
    CASE WHEN abs(c.covariance) <= 1 THEN acos(c.covariance) END AS phase_delta
FROM sized s LEFT JOIN c ON s.experiment_id = c.experiment_id
