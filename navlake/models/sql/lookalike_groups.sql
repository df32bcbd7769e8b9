WITH RECURSIVE links AS MATERIALIZED (FROM $category_correlations WHERE correlation >= 0.99),
reached AS (
    SELECT category, fund, peer_fund FROM links
    UNION
    SELECT reached.category, reached.fund, links.peer_fund
    FROM reached JOIN links ON links.category = reached.category AND links.fund = reached.peer_fund
)
SELECT category, fund, min(peer_fund) AS group_fund, count(*) AS group_size
FROM reached
GROUP BY ALL
