WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([keywords, lower(en_translations)]) AS one,
        unnest([lower(en_translations), keywords]) AS other
    FROM entries WHERE keywords IS NOT NULL AND en_translations <> '-'
),
smallest (phrase, family) USING KEY (phrase) AS (
    SELECT DISTINCT keywords, keywords FROM catalog_keywords
    UNION ALL
    SELECT other, min(s.family)
    FROM smallest s JOIN links ON one = s.phrase LEFT JOIN recurring.smallest known ON known.phrase = other
    WHERE known.family IS NULL OR s.family < known.family
    GROUP BY other
)
SELECT DISTINCT keywords, family,
    count(DISTINCT keywords) OVER (PARTITION BY family) AS family_keywords,
    count(DISTINCT market) OVER (PARTITION BY family) AS family_markets
FROM catalog_keywords JOIN smallest ON phrase = keywords
