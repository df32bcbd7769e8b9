WITH sides AS (
    SELECT *
    FROM (SELECT 'old' AS side, * FROM fund_list UNION ALL SELECT 'new', * FROM $catalog_build)
    LEFT JOIN fund_types USING (fund_type)
    QUALIFY row_number() OVER (PARTITION BY side, fund ORDER BY fund_type, fund_name) = 1
)
SELECT fund, was.fund_name AS old_name, was.fund_type AS old_type,
    now.fund_name AS new_name, now.fund_type AS new_type,
    CASE WHEN was.side IS NULL THEN 'added'
        WHEN now.side IS NULL THEN 'removed'
        WHEN old_type != new_type THEN 'retyped'
        WHEN old_name != new_name THEN 'renamed'
        ELSE 'unchanged' END AS outcome,
    outcome = 'retyped' AND was.category IS DISTINCT FROM now.category AS moved
FROM (FROM sides WHERE side = 'old') was FULL JOIN (FROM sides WHERE side = 'new') now USING (fund)
