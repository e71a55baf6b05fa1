SELECT experiment_id, count(*) AS n_rows, count(DISTINCT label) AS n_labels,
    min(label) AS min_label, max(label) AS max_label
FROM flow_labels
WHERE experiment_id IS NOT NULL
GROUP BY experiment_id
HAVING count(DISTINCT label) > 1
