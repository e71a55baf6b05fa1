-- Shared steps: distinct listed files, recording keys, tokens, parsed samples,
-- one row per (experiment_id, channel) with NULL samples when two files claim it.
WITH listed AS (
    SELECT DISTINCT path, body FROM signal_files
),
rec AS (
    SELECT
        CAST(regexp_extract(path, '/(Sensor[1-4])/row([0-9]+)\.csv$', 2) AS BIGINT) AS experiment_id,
        regexp_extract(path, '/(Sensor[1-4])/row([0-9]+)\.csv$', 1) AS channel,
        path,
        regexp_replace(regexp_replace(body, '\s+$', ''), ',$', '') AS stripped
    FROM listed
    WHERE regexp_matches(path, '/(Sensor[1-4])/row([0-9]+)\.csv$')
),
tok AS (
    SELECT experiment_id, channel, path,
        CASE WHEN stripped = '' THEN CAST([] AS VARCHAR[])
             ELSE list_transform(string_split(stripped, ','),
                                 lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(13)))
        END AS tokens
    FROM rec
),
sig AS (
    SELECT experiment_id, channel, path, tokens,
        list_transform(tokens, lambda t: CASE
            WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(t AS DOUBLE)
            WHEN lower(t) IN ('nan', '+nan', '-nan') THEN CAST('nan' AS DOUBLE)
            WHEN lower(t) IN ('inf', '+inf') THEN CAST('inf' AS DOUBLE)
            WHEN lower(t) = '-inf' THEN CAST('-inf' AS DOUBLE)
        END) AS samples
    FROM tok
),
keyed AS (
    SELECT experiment_id, channel, count(*) AS n_files,
        CASE WHEN count(*) = 1 THEN any_value(samples) END AS samples,
        CASE WHEN count(*) = 1 THEN any_value(tokens) END AS tokens
    FROM sig
    GROUP BY experiment_id, channel
),
checked AS (
    SELECT *,
        coalesce(len(samples) > 0
                 AND len(list_filter(samples, lambda v: v IS NULL OR isnan(v) OR isinf(v))) = 0,
                 false) AS valid
    FROM keyed
)
