-- All 18 ranks and percentiles of the rows of `metrics`. A rank is the peers that are no better.
WITH merits AS (
    SELECT category, fund, nav_date, metric,
        if(metric LIKE 'var%', -round(amount, 12), amount) AS merit
    FROM (
        UNPIVOT (SELECT *, ret_7d IS NOT NULL AS has_week FROM metrics)
        ON COLUMNS('^(ret|var)_') INTO NAME metric VALUE amount
    )
    WHERE has_week OR metric LIKE 'var%'
), ranked AS (
    SELECT *, count(*) OVER peers AS n,
        count(*) OVER peers + 1 - rank() OVER (peers ORDER BY merit DESC) AS place
    FROM merits
    WINDOW peers AS (PARTITION BY category, nav_date, metric)
)
SELECT category, fund, nav_date,
    max(place) FILTER (metric = 'ret_7d') AS ret_7d_rank,
    max(place / n) FILTER (metric = 'ret_7d') AS ret_7d_pct,
    max(place) FILTER (metric = 'ret_30d') AS ret_30d_rank,
    max(place / n) FILTER (metric = 'ret_30d') AS ret_30d_pct,
    max(place) FILTER (metric = 'ret_90d') AS ret_90d_rank,
    max(place / n) FILTER (metric = 'ret_90d') AS ret_90d_pct,
    max(place) FILTER (metric = 'ret_180d') AS ret_180d_rank,
    max(place / n) FILTER (metric = 'ret_180d') AS ret_180d_pct,
    max(place) FILTER (metric = 'ret_270d') AS ret_270d_rank,
    max(place / n) FILTER (metric = 'ret_270d') AS ret_270d_pct,
    max(place) FILTER (metric = 'ret_366d') AS ret_366d_rank,
    max(place / n) FILTER (metric = 'ret_366d') AS ret_366d_pct,
    max(place) FILTER (metric = 'ret_q2') AS ret_q2_rank,
    max(place / n) FILTER (metric = 'ret_q2') AS ret_q2_pct,
    max(place) FILTER (metric = 'ret_q3') AS ret_q3_rank,
    max(place / n) FILTER (metric = 'ret_q3') AS ret_q3_pct,
    max(place) FILTER (metric = 'ret_q4') AS ret_q4_rank,
    max(place / n) FILTER (metric = 'ret_q4') AS ret_q4_pct,
    max(place) FILTER (metric = 'var_7d') AS var_7d_rank,
    max(place / n) FILTER (metric = 'var_7d') AS var_7d_pct,
    max(place) FILTER (metric = 'var_30d') AS var_30d_rank,
    max(place / n) FILTER (metric = 'var_30d') AS var_30d_pct,
    max(place) FILTER (metric = 'var_90d') AS var_90d_rank,
    max(place / n) FILTER (metric = 'var_90d') AS var_90d_pct,
    max(place) FILTER (metric = 'var_180d') AS var_180d_rank,
    max(place / n) FILTER (metric = 'var_180d') AS var_180d_pct,
    max(place) FILTER (metric = 'var_270d') AS var_270d_rank,
    max(place / n) FILTER (metric = 'var_270d') AS var_270d_pct,
    max(place) FILTER (metric = 'var_366d') AS var_366d_rank,
    max(place / n) FILTER (metric = 'var_366d') AS var_366d_pct,
    max(place) FILTER (metric = 'var_q2') AS var_q2_rank,
    max(place / n) FILTER (metric = 'var_q2') AS var_q2_pct,
    max(place) FILTER (metric = 'var_q3') AS var_q3_rank,
    max(place / n) FILTER (metric = 'var_q3') AS var_q3_pct,
    max(place) FILTER (metric = 'var_q4') AS var_q4_rank,
    max(place / n) FILTER (metric = 'var_q4') AS var_q4_pct
FROM ranked
GROUP BY category, fund, nav_date
