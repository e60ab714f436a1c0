WITH chosen AS (
    SELECT {dims}, month, year, date, search_volume, to_json([{dims}, month, year::VARCHAR])::VARCHAR AS id FROM offers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY search_volume IS NULL, drop_id DESC, market DESC) = 1
),
kept AS (
    SELECT * EXCLUDE (row_no), to_json([{dims}, month, year::VARCHAR])::VARCHAR AS id FROM stored
)
SELECT k.* EXCLUDE (id) REPLACE (coalesce(c.search_volume, k.search_volume) AS search_volume),
    CASE WHEN coalesce(c.search_volume, k.search_volume) IS DISTINCT FROM k.search_volume THEN 'updated'
        ELSE 'unchanged'
    END AS action,
    k.search_volume AS previous_volume
FROM kept k LEFT JOIN chosen c USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (id), 'inserted' AS action FROM chosen WHERE id NOT IN (SELECT id FROM kept)
