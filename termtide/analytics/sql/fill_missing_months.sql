WITH calendar AS (
    SELECT {dims}, series, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM observations WHERE search_volume IS NOT NULL GROUP BY {dims}, series
),
framed AS (
    SELECT c.*, row_no, search_volume,
        last_value(point IGNORE NULLS) OVER (PARTITION BY series ORDER BY period) AS earlier,
        last_value(point IGNORE NULLS) OVER (PARTITION BY series ORDER BY period DESC) AS later
    FROM calendar c
    LEFT JOIN (
        SELECT series, period, row_no, search_volume,
            if(search_volume IS NULL, NULL, {'p': period, 'v': search_volume}) AS point
        FROM observations
    ) USING (series, period)
)
SELECT {dims}, period,
    coalesce(
        search_volume,
        earlier.v + (later.v - earlier.v) * date_diff('month', earlier.p, period)
            / date_diff('month', earlier.p, later.p)
    ) AS volume,
    CASE WHEN search_volume IS NOT NULL THEN 'known' WHEN row_no IS NOT NULL THEN 'blank' ELSE 'absent' END AS origin
FROM framed
