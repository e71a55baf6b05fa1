WITH listed AS (
    SELECT DISTINCT path, body FROM signal_files
),
rec AS (
    SELECT path,
        CASE WHEN regexp_matches(path, '/(Sensor[1-4])/row([0-9]+)\.csv$')
             THEN CAST(regexp_extract(path, '/(Sensor[1-4])/row([0-9]+)\.csv$', 2) AS BIGINT) END AS experiment_id,
        CASE WHEN regexp_matches(path, '/(Sensor[1-4])/row([0-9]+)\.csv$')
             THEN regexp_extract(path, '/(Sensor[1-4])/row([0-9]+)\.csv$', 1) END AS channel,
        regexp_replace(regexp_replace(body, '\s+$', ''), ',$', '') AS stripped
    FROM listed
),
tok AS (
    SELECT path, experiment_id, channel,
        CASE WHEN stripped = '' THEN CAST([] AS VARCHAR[])
             ELSE list_transform(string_split(stripped, ','),
                                 lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(13)))
        END AS tokens
    FROM rec
),
counted AS (
    SELECT path, experiment_id, channel,
        CASE WHEN experiment_id IS NOT NULL THEN CAST(len(tokens) AS INTEGER) END AS n_tokens,
        CASE WHEN experiment_id IS NOT NULL THEN CAST(len(list_filter(tokens, lambda t:
            NOT (regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(t AS DOUBLE))))) AS INTEGER) END AS n_bad
    FROM tok
),
claims AS (
    SELECT experiment_id, channel, count(*) AS n_paths FROM counted
    WHERE experiment_id IS NOT NULL GROUP BY experiment_id, channel
)
SELECT c.path, c.experiment_id, c.channel, c.n_tokens, c.n_bad,
    CASE WHEN c.experiment_id IS NULL THEN 'not_recording'
         WHEN c.n_tokens = 0 THEN 'empty'
         WHEN k.n_paths > 1 THEN 'ambiguous'
         WHEN c.n_bad > 0 THEN 'bad_value'
         ELSE 'ok' END AS status
FROM counted c LEFT JOIN claims k ON c.experiment_id = k.experiment_id AND c.channel = k.channel
