-- Every entry of every catalog file; an unreadable file has one row with entry_no -1.
WITH bodies AS (
    SELECT file_id, fetched_on,
        regexp_extract(payload, '(?s)\A\x{FEFF}?var r = (.*);\s*\z', 1) AS body
    FROM catalog_files
), lists AS (
    SELECT *, CASE WHEN json_valid(body) THEN from_json(body, '[["VARCHAR"]]') END AS entries
    FROM bodies
), numbered AS (
    SELECT file_id, fetched_on, unnest(range(len(entries))) AS entry_no, unnest(entries) AS entry
    FROM lists
    UNION ALL
    SELECT file_id, fetched_on, -1, NULL FROM lists WHERE entries IS NULL
)
SELECT file_id, fetched_on, entry_no::INTEGER AS entry_no,
    entry[1] AS fund, entry[3] AS fund_name, entry[4] AS type_label
FROM numbered
