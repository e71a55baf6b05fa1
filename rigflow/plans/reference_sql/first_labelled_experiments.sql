, both_c AS (
    SELECT experiment_id FROM checked WHERE channel IN ('Sensor3', 'Sensor4')
    GROUP BY experiment_id HAVING count(DISTINCT channel) = 2
)
SELECT DISTINCT f.experiment_id FROM flow_labels f JOIN both_c b ON f.experiment_id = b.experiment_id
ORDER BY f.experiment_id LIMIT 2
