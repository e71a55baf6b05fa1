, xy AS (
    SELECT x.experiment_id,
        CASE WHEN x.valid THEN x.samples END AS xs,
        CASE WHEN y.valid THEN y.samples END AS ys
    FROM checked x JOIN checked y
      ON x.experiment_id = y.experiment_id AND x.channel = 'Sensor3' AND y.channel = 'Sensor4'
),
usable AS (
    SELECT * FROM xy
    WHERE len(xs) = len(ys) AND len(xs) >= 2
      AND list_min(xs) <> list_max(xs) AND list_min(ys) <> list_max(ys)
),
pairs AS (
    SELECT experiment_id, unnest(xs) AS xv, unnest(ys) AS yv FROM usable
),
r AS (
    SELECT experiment_id, greatest(-1.0, least(1.0, corr(xv, yv))) AS correlation
    FROM pairs GROUP BY experiment_id
)
SELECT xy.experiment_id, acos(r.correlation) AS phase_difference
FROM xy LEFT JOIN r ON xy.experiment_id = r.experiment_id
