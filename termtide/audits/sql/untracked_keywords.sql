SELECT market, keywords, count(*) AS drops, min(period) AS first_period, max(period) AS last_period,
    max(search_volume) AS max_volume, last(search_volume ORDER BY period, drop_id) AS latest_volume
FROM last_rows ANTI JOIN catalog_keywords USING (market, keywords)
WHERE keywords IS NOT NULL
GROUP BY market, keywords
