SELECT DISTINCT experiment_id, label, weight, measured_at, operator_note
FROM flow_labels
WHERE experiment_id IS NOT NULL AND label IS NOT NULL AND isfinite(label)
