, per_exp AS (
    SELECT experiment_id,
        count(*) FILTER (WHERE channel = 'Sensor1') AS n1,
        count(*) FILTER (WHERE channel = 'Sensor2') AS n2,
        max(CASE WHEN channel = 'Sensor1' AND valid THEN list_sum(samples) / len(samples) END) AS p1,
        max(CASE WHEN channel = 'Sensor2' AND valid THEN list_sum(samples) / len(samples) END) AS p2
    FROM checked
    GROUP BY experiment_id
)
SELECT experiment_id, p1, p2 FROM per_exp WHERE n1 > 0 AND n2 > 0
