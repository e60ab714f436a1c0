WITH guards AS (
    SELECT market,
        list_contains(header, 'English Full Segment Specific Name') AS english,
        list_contains(header, 'Local Full Segment Name') AS native
    FROM sheets
    WHERE (NOT english OR list_contains(header, 'English Full Segment Name'))
        AND (NOT native OR list_contains(header, 'Local Full Segment Specific Name'))
)
SELECT e.* EXCLUDE (written) REPLACE (
        if(english, english_full_segment_name, '-') AS english_full_segment_name,
        if(native, local_full_segment_specific_name, '-') AS local_full_segment_specific_name
    ),
    (NOT english AND e.english_full_segment_name IS DISTINCT FROM '-')
        OR (NOT native AND e.local_full_segment_specific_name IS DISTINCT FROM '-') AS key_differs
FROM entries e JOIN guards USING (market)
