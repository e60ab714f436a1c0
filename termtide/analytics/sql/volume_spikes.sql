SELECT v.*, median(e.volume) AS baseline, count(*)::INT AS baseline_months, v.volume / median(e.volume) AS ratio
FROM keyword_volumes v JOIN keyword_volumes e ON e.country IS NOT DISTINCT FROM v.country AND e.keywords = v.keywords
WHERE date_diff('month', e.period, v.period) BETWEEN 1 AND 12
GROUP BY v.country, v.keywords, v.period, v.volume
HAVING baseline_months >= 6 AND baseline > 0 AND v.volume >= 3 * baseline
