WITH points AS (
    SELECT market, ln(1 + s.search_volume::DOUBLE) AS x, ln(1 + p.search_volume::DOUBLE) AS y
    FROM last_rows_per_feed p JOIN last_rows_per_feed s USING (drop_id, market, keywords)
    WHERE p.feed = 'primary' AND s.feed = 'secondary' AND p.search_volume >= 0 AND s.search_volume >= 0
),
fits AS (
    SELECT market, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points GROUP BY market HAVING count(DISTINCT x) > 1
)
SELECT market, count(*) AS pairs, intercept, slope,
    sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse, sqrt(avg(pow(y - x, 2))) AS raw_rmse
FROM points LEFT JOIN fits USING (market)
GROUP BY market, intercept, slope
