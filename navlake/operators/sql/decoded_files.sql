-- Every price file with its header date, its arrays and the first thing wrong with it.
WITH texts AS (
    SELECT file_id, fund, fetched_at, payload IS NULL AS failed,
        try_cast(regexp_extract(
            regexp_extract(payload, '(?s)\A(.*?)var ishb=false', 1),
            '/\*(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:[0-5]\d)\*/\z', 1
        ) AS TIMESTAMP)::DATE AS header_date,
        regexp_extract(payload, '(?s)Data_netWorthTrend = (.*?);/\*累计净值走势\*/', 1) AS unit_text,
        regexp_extract(payload, '(?s)Data_ACWorthTrend = (.*?);/\*累计收益率走势', 1) AS acc_text
    FROM nav_files
), lists AS (
    SELECT *,
        CASE WHEN json_valid(unit_text) THEN from_json(unit_text, '["JSON"]') END AS unit,
        CASE WHEN json_valid(acc_text) THEN from_json(acc_text, '["JSON"]') END AS acc
    FROM texts
), numbers AS (
    SELECT *,
        [try_cast(p ->> 'x' AS DOUBLE) FOR p IN unit] AS times,
        [try_cast(p ->> 'y' AS DOUBLE) FOR p IN unit] AS net_worths,
        [try_cast(p ->> 0 AS DOUBLE) FOR p IN acc] AS acc_times,
        [try_cast(p ->> 1 AS DOUBLE) FOR p IN acc] AS acc_worths,
        [p FOR p IN acc IF json_array_length(p) IS DISTINCT FROM 2 OR ((p ->> 1) IS NOT NULL
            AND isfinite(try_cast(p ->> 1 AS DOUBLE)) IS NOT TRUE)] AS bad_pairs
    FROM lists
), dated AS (
    SELECT *, [epoch_ms(t::BIGINT + 8 * 3600000)::DATE FOR t IN times] AS dates FROM numbers
)
SELECT * EXCLUDE (failed, unit, acc, bad_pairs),
    CASE WHEN failed THEN 'no_payload'
        WHEN header_date IS NULL THEN 'bad_header'
        WHEN coalesce(len(unit), 0) = 0 OR coalesce(len(acc), 0) = 0 THEN 'bad_series'
        WHEN len([t FOR t IN times IF t = floor(t)]) < len(unit)
            OR len([y FOR y IN net_worths IF isfinite(y)]) < len(unit)
            OR len(bad_pairs) > 0 THEN 'bad_value'
        WHEN list_unique(dates) < len(dates) THEN 'repeated_date' END AS defect
FROM dated
