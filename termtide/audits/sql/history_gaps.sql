SELECT {dims}, (period + INTERVAL 1 MONTH)::DATE AS gap_start, (next_period - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', period, next_period) - 1)::INT AS months
FROM (SELECT *, lead(period) OVER (PARTITION BY series ORDER BY period) AS next_period FROM observations)
WHERE date_diff('month', period, next_period) > 1
