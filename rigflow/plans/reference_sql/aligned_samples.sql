, xy AS (
    SELECT x.experiment_id, x.samples AS xs, y.samples AS ys, least(len(x.samples), len(y.samples)) AS n
    FROM checked x JOIN checked y
      ON x.experiment_id = y.experiment_id AND x.channel = 'Sensor3' AND y.channel = 'Sensor4'
    WHERE x.n_files = 1 AND y.n_files = 1
)
SELECT experiment_id, CAST(unnest(range(n)) AS BIGINT) AS sample_idx,
    unnest(xs[1:n]) AS x, unnest(ys[1:n]) AS y
FROM xy WHERE n > 0
