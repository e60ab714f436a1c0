WITH tracked AS (
    SELECT DISTINCT country, segment, bank, keywords FROM entries WHERE bank IS NOT NULL AND keywords IS NOT NULL
),
latest AS (
    SELECT * FROM keyword_volumes QUALIFY period = max(period) OVER (PARTITION BY country, keywords)
),
gaps AS (
    SELECT b.country, b.segment, b.bank, t.keywords, count(*) AS rivals
    FROM (SELECT DISTINCT country, segment, bank FROM tracked) b
    JOIN tracked t ON t.country IS NOT DISTINCT FROM b.country AND t.segment IS NOT DISTINCT FROM b.segment
    ANTI JOIN tracked own ON own.country IS NOT DISTINCT FROM b.country AND own.bank = b.bank
        AND own.keywords = t.keywords
    GROUP BY ALL
)
SELECT g.country, segment, bank,
    row_number() OVER (
        PARTITION BY g.country, segment, bank ORDER BY rivals DESC, volume DESC NULLS LAST, g.keywords
    )::INT AS place,
    g.keywords, rivals, volume AS latest_volume
FROM gaps g LEFT JOIN latest l ON l.country IS NOT DISTINCT FROM g.country AND l.keywords = g.keywords
QUALIFY place <= 10
