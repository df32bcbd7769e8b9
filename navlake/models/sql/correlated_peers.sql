SELECT category, fund, (row_number() OVER best_first)::INTEGER AS place, peer_fund, correlation
FROM $category_correlations
WHERE fund != peer_fund
WINDOW best_first AS (PARTITION BY category, fund ORDER BY round(correlation, 9) DESC, peer_fund)
QUALIFY place <= 5
