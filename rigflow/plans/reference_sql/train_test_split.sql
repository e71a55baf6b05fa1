SELECT experiment_id,
    CASE WHEN CAST(('0x' || substr(md5('284:' || CAST(experiment_id AS VARCHAR)), 1, 8)) AS BIGINT)
              / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT experiment_id FROM flow_labels WHERE experiment_id IS NOT NULL)
