SELECT experiment_id, channel, CAST(len(samples) AS INTEGER) AS n_samples, samples, valid
FROM checked
