-- The price points with their nine trailing returns.
WITH nav AS $price_points
SELECT nav.*, COLUMNS('ret_') FROM nav JOIN $calendar_metrics USING (category, fund, nav_date)
