WITH held AS $current_prices, chosen AS (
    SELECT * FROM (SELECT category, fund, max(nav_date) AS watermark FROM held GROUP BY ALL)
    JOIN $newest_sound_files USING (fund)
), offered AS (
    SELECT category, fund, unnest(dates) AS nav_date, unnest(net_worths) AS y FROM chosen
), matched AS (
    SELECT category, fund, nav_date, y, net_worth, held.fund IS NOT NULL AS is_stored
    FROM held FULL JOIN offered USING (category, fund, nav_date)
)
SELECT category, fund, file_id,
    count(*) FILTER (y = net_worth) AS n_equal,
    count(y) FILTER (is_stored AND y IS DISTINCT FROM net_worth) AS n_different,
    count(*) FILTER (y IS NULL) AS n_only_stored,
    count(*) FILTER (NOT is_stored AND nav_date < watermark) AS n_missed,
    count(*) FILTER (nav_date > watermark) AS n_pending
FROM matched JOIN chosen USING (category, fund)
GROUP BY ALL
