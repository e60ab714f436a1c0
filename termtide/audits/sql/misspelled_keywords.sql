WITH unreported AS (
    SELECT *, string_split(keywords, '') AS points
    FROM catalog_keywords ANTI JOIN feed_keywords USING (market, keywords)
),
untracked AS (
    SELECT *, string_split(keywords, '') AS points
    FROM feed_keywords ANTI JOIN catalog_keywords USING (market, keywords)
)
SELECT market, c.keywords AS catalog_keyword, f.keywords AS feed_keyword,
    ['delete', 'replace', 'insert'][len(f.points) - len(c.points) + 2] AS edit, max_volume
FROM unreported c JOIN untracked f USING (market)
-- One edit: the common beginning and the common end leave at most one code point of the longer keyword.
WHERE abs(len(f.points) - len(c.points)) <= 1
    AND list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(c.points, f.points)], true)
        + list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(c.points[:-:-1], f.points[:-:-1])], true)
        > greatest(len(c.points), len(f.points))
