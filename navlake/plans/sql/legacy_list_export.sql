WITH fund_list AS $catalog_build,
failed AS (
    SELECT category, fund, row_number() OVER (PARTITION BY category ORDER BY fund) AS place
    FROM $nav_load_errors
), sizes AS (SELECT category, count(*) AS n FROM failed GROUP BY category)
SELECT fund, fund_name AS name, CAST(fund_type AS VARCHAR) AS type,
    category || '_fund_data_error_list.txt' AS error_file,
    if(category IS NULL, NULL, coalesce(n, 0)) AS n_errors, place AS error_position
FROM fund_list
JOIN fund_types USING (fund_type)
LEFT JOIN sizes USING (category)
LEFT JOIN failed USING (category, fund)
