-- Each update once, with its market date and whether it is valid.
SELECT *, count(*) AS deliveries,
    epoch_ms(nav_ms + 8 * 3600000)::DATE AS nav_date,
    (sent_at + INTERVAL 8 HOUR)::DATE AS sent_market_date,
    (fund IS NOT NULL AND nav_ms IS NOT NULL AND net_worth > 0) IS TRUE AS is_valid
FROM nav_updates
GROUP BY ALL
