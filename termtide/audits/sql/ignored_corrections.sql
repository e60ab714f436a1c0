WITH offered AS (
    SELECT drop_id, {dims}, month, year, market, search_volume AS offered_volume,
        to_json([{dims}, month, year::VARCHAR])::VARCHAR AS id
    FROM offers QUALIFY row_number() OVER (PARTITION BY drop_id, id ORDER BY market DESC) = 1
),
kept AS (
    SELECT to_json([{dims}, month, year::VARCHAR])::VARCHAR AS id, search_volume AS kept_volume, drop_id AS kept_drop_id
    FROM refreshed
)
SELECT * EXCLUDE (id),
    CASE WHEN kept_volume IS NULL THEN 'would_fill' WHEN offered_volume IS NULL THEN 'would_erase' ELSE 'would_change'
    END AS kind
FROM offered JOIN kept USING (id)
WHERE offered_volume IS DISTINCT FROM kept_volume
