-- All 24 metrics of every row of `nav`, from windows over its full calendar.
WITH horizons AS (
    SELECT category, fund, nav_date, observed,
        (worth - lag(worth, 7) OVER w) / nullif(lag(worth, 7) OVER w, 0) AS ret_7d,
        (worth - lag(worth, 30) OVER w) / nullif(lag(worth, 30) OVER w, 0) AS ret_30d,
        (worth - lag(worth, 90) OVER w) / nullif(lag(worth, 90) OVER w, 0) AS ret_90d,
        (worth - lag(worth, 180) OVER w) / nullif(lag(worth, 180) OVER w, 0) AS ret_180d,
        (worth - lag(worth, 270) OVER w) / nullif(lag(worth, 270) OVER w, 0) AS ret_270d,
        (worth - lag(worth, 366) OVER w) / nullif(lag(worth, 366) OVER w, 0) AS ret_366d,
        if(age >= 7, 100 * var_samp(day_growth) OVER (w ROWS 7 PRECEDING), NULL) AS var_7d,
        if(age >= 30, 100 * var_samp(day_growth) OVER (w ROWS 30 PRECEDING), NULL) AS var_30d,
        if(age >= 90, 100 * var_samp(day_growth) OVER (w ROWS 90 PRECEDING), NULL) AS var_90d,
        if(age >= 180, 100 * var_samp(day_growth) OVER (w ROWS 180 PRECEDING), NULL) AS var_180d,
        if(age >= 270, 100 * var_samp(day_growth) OVER (w ROWS 270 PRECEDING), NULL) AS var_270d,
        if(age >= 366, 100 * var_samp(day_growth) OVER (w ROWS 366 PRECEDING), NULL) AS var_366d,
        if(age >= 7, avg((day_growth >= 0)::INT) OVER (w ROWS 7 PRECEDING), NULL) AS pos_7d,
        if(age >= 30, avg((day_growth >= 0)::INT) OVER (w ROWS 30 PRECEDING), NULL) AS pos_30d,
        if(age >= 90, avg((day_growth >= 0)::INT) OVER (w ROWS 90 PRECEDING), NULL) AS pos_90d,
        if(age >= 180, avg((day_growth >= 0)::INT) OVER (w ROWS 180 PRECEDING), NULL) AS pos_180d,
        if(age >= 270, avg((day_growth >= 0)::INT) OVER (w ROWS 270 PRECEDING), NULL) AS pos_270d,
        if(age >= 366, avg((day_growth >= 0)::INT) OVER (w ROWS 366 PRECEDING), NULL) AS pos_366d
    FROM $calendar_days
    WINDOW w AS (PARTITION BY category, fund ORDER BY nav_date)
)
SELECT category, fund, nav_date,
    COLUMNS('ret_'),
    lag(ret_90d, 90) OVER w AS ret_q2,
    lag(ret_90d, 180) OVER w AS ret_q3,
    lag(ret_90d, 270) OVER w AS ret_q4,
    COLUMNS('var_'),
    lag(var_90d, 90) OVER w AS var_q2,
    lag(var_90d, 180) OVER w AS var_q3,
    lag(var_90d, 270) OVER w AS var_q4,
    COLUMNS('pos_')
FROM horizons
WINDOW w AS (PARTITION BY category, fund ORDER BY nav_date)
QUALIFY observed
