WITH ratios AS (
    SELECT *, volume / avg(volume) OVER keyword_year AS ratio
    FROM (
        SELECT country, keywords_grouping, keywords, year, period, max(search_volume) AS volume
        FROM measurements WHERE search_volume >= 0 GROUP BY ALL
    )
    WINDOW keyword_year AS (PARTITION BY country, keywords_grouping, keywords, year)
    QUALIFY count(*) OVER keyword_year = 12 AND sum(volume) OVER keyword_year > 0
)
SELECT country, keywords_grouping, month(period)::INT AS month_no, count(*) AS keyword_years, avg(ratio) AS season_index
FROM ratios
GROUP BY ALL
