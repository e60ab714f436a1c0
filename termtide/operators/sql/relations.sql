-- The relations that the other statements build on. List positions count from 1 here.
missing_words AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A',
        '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS word
),
month_numbers AS (
    SELECT lower(strftime(make_date(2000, n, 1), '%b')) AS abbreviation, n AS month_no FROM range(1, 13) AS t(n)
),
header_periods AS (
    SELECT title, month, year, CASE WHEN year >= 1900 THEN make_date(year, month_no, 1) END AS period
    FROM (
        SELECT DISTINCT title, substr(title, 16, 3) AS month,
            CASE WHEN regexp_full_match(substr(title, 20, 4), '[0-9]{4}') THEN substr(title, 20, 4) END::BIGINT AS year
        FROM (SELECT unnest(header) AS title FROM feed_files)
    )
    LEFT JOIN month_numbers ON abbreviation = lower(month)
),
sheets AS (
    SELECT *, list_has_all(header,
        ['Bank', 'Segment', 'Keywords Grouping', 'Keywords', 'Country', 'Language']) AS usable
    FROM catalog_sheets
),
visible_files AS (
    SELECT *, left(file_name, -5) AS market, count(DISTINCT feed) OVER (PARTITION BY drop_id, file_name) = 2 AS paired
    FROM feed_files
    WHERE feed IN ('primary', 'secondary')
        AND ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '~$')
),
primary_files AS (
    SELECT f.*, header[14] AS volume_header, month, year, period
    FROM visible_files f LEFT JOIN header_periods ON title = header[14]
    WHERE feed = 'primary'
),
file_faults AS (
    SELECT file_id, 'no_keywords_sheet' AS fault FROM visible_files
    WHERE list_contains(sheet_names, 'Keywords') IS NOT TRUE
    UNION ALL
    SELECT file_id, 'too_narrow' FROM visible_files
    WHERE coalesce(len(header), 0) < CASE WHEN feed = 'primary' THEN 14 WHEN paired THEN 5 END
    UNION ALL
    SELECT file_id, 'bad_first_header' FROM primary_files WHERE header[1] IS DISTINCT FROM 'Keywords'
    UNION ALL
    SELECT file_id, 'bad_period' FROM primary_files WHERE period IS NULL
    UNION ALL
    SELECT file_id, 'no_catalog_sheet' FROM primary_files WHERE market NOT IN (SELECT market FROM sheets)
    UNION ALL
    SELECT file_id, 'bad_catalog_sheet' FROM primary_files JOIN sheets USING (market) WHERE NOT usable
),
faulty_drops AS (
    SELECT DISTINCT drop_id FROM file_faults JOIN feed_files USING (file_id)
),
deliveries AS (
    SELECT * FROM primary_files WHERE drop_id NOT IN (SELECT drop_id FROM faulty_drops)
),
-- Each numeral is digits * 10 ^ zeros, where digits neither starts nor ends with 0.
numerals AS (
    SELECT cell, part.sign, trim(part.whole || part.decimals, '0') AS digits,
        coalesce(try_cast(part.exponent AS DOUBLE), 0) + length(part.whole)
            - length(rtrim(part.whole || part.decimals, '0')) AS zeros,
        CASE
            WHEN part.whole = '' THEN 'not_a_number'
            WHEN digits = '' THEN NULL
            WHEN zeros < 0 THEN 'fraction'
            WHEN zeros > 18 THEN 'out_of_range'
        END AS problem
    FROM (
        SELECT cell, regexp_extract(
            cell, '^([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$', ['sign', 'whole', 'decimals', 'exponent']
        ) AS part
        FROM (SELECT unnest(cells[3:14]) AS cell FROM primary_feed UNION SELECT cells[5] FROM secondary_feed)
        WHERE cell NOT IN (SELECT word FROM missing_words)
    )
),
volume_cells AS (
    SELECT cell,
        CASE WHEN problem IS NULL
            THEN try_cast(sign || '0' || digits || repeat('0', least(abs(zeros), 18)::INT) AS BIGINT)
        END AS search_volume,
        CASE WHEN search_volume IS NULL THEN coalesce(problem, 'out_of_range') END AS reason
    FROM numerals
),
delivered_rows AS (
    SELECT file_id, file_name, drop_id, market, delivered_at, feed, row_no, v.cell, search_volume, reason,
        CASE WHEN keyword_cell NOT IN (SELECT word FROM missing_words) THEN keyword_cell END AS written
    FROM (
        SELECT file_id, 'primary' AS feed, row_no, cells[1] AS keyword_cell, cells[14] AS volume_cell FROM primary_feed
        UNION ALL
        SELECT file_id, 'secondary', row_no, cells[2], cells[5] FROM secondary_feed
    )
    JOIN visible_files USING (file_id, feed)
    LEFT JOIN volume_cells v ON v.cell = volume_cell
),
feed_rows AS (
    SELECT r.*, lower(written) AS keywords, paired, volume_header, period
    FROM delivered_rows r JOIN deliveries USING (drop_id, market)
),
merged_rows AS (
    SELECT * FROM feed_rows
    QUALIFY NOT paired OR row_number() OVER (PARTITION BY drop_id, market, written ORDER BY feed DESC, row_no DESC) = 1
),
last_rows AS (
    SELECT * FROM feed_rows
    QUALIFY row_number() OVER (PARTITION BY drop_id, market, keywords ORDER BY feed DESC, row_no DESC) = 1
),
last_rows_per_feed AS (
    SELECT * FROM feed_rows QUALIFY row_number() OVER (PARTITION BY file_id, keywords ORDER BY row_no DESC) = 1
),
month_cells AS (
    SELECT r.file_id, r.drop_id, r.market, r.row_no, c.position, r.keywords, p.month, p.year, p.period, v.search_volume
    FROM feed_rows r
    JOIN primary_feed raw USING (file_id, row_no)
    JOIN (SELECT file_id, header, unnest(range(2, 14))::INT AS position FROM deliveries) c USING (file_id)
    JOIN header_periods p ON p.title = c.header[c.position + 1] AND p.period IS NOT NULL
    LEFT JOIN volume_cells v ON v.cell = raw.cells[c.position + 1]
),
entries AS (
    SELECT market, row_no, v[1] AS bank, v[2] AS local_bank_name, v[3] AS segment, v[4] AS english_full_segment_name,
        v[5] AS local_full_segment_specific_name, v[6] AS bank_specific_name, v[7] AS keywords_grouping,
        v[8] AS en_translations, lower(v[9]) AS keywords, v[10] AS country, v[11] AS language, v[9] AS written
    FROM (
        SELECT market, row_no, list_transform(
            [
                'Bank', 'Local Bank Name', 'Segment', 'English Full Segment Name', 'Local Full Segment Specific Name',
                'Bank Specific Name', 'Keywords Grouping', 'EN Translations', 'Keywords', 'Country', 'Language'
            ],
            lambda title: CASE
                WHEN NOT list_contains(header, title) THEN '-'
                WHEN NOT list_contains(missing, cells[list_position(header, title)])
                    THEN cells[list_position(header, title)]
            END
        ) AS v
        FROM catalog_rows JOIN (SELECT *, (SELECT list(word) FROM missing_words) AS missing FROM sheets) USING (market)
        WHERE usable
    )
),
catalog_keywords AS (
    SELECT DISTINCT market, keywords FROM entries WHERE keywords IS NOT NULL
),
feed_keywords AS (
    SELECT market, keywords, count(*) AS feed_rows, max(search_volume) AS max_volume
    FROM feed_rows WHERE keywords IS NOT NULL GROUP BY ALL
),
monthly_update AS (
    SELECT d.drop_id, d.market, e.row_no AS catalog_row_no, r.feed, r.row_no AS feed_row_no,
        e.* EXCLUDE (market, row_no, written), d.month, d.year, d.period AS date, r.search_volume
    FROM deliveries d
    JOIN entries e ON e.market = d.market
    LEFT JOIN merged_rows r ON r.drop_id = d.drop_id AND r.market = d.market
        AND r.keywords IS NOT DISTINCT FROM e.keywords
),
offers AS (
    SELECT * FROM monthly_update
    QUALIFY row_number() OVER (PARTITION BY drop_id, market, catalog_row_no ORDER BY feed DESC, feed_row_no DESC) = 1
),
stored AS (
    SELECT * REPLACE (date::DATE AS date) FROM volume_history
    QUALIFY row_number() OVER (PARTITION BY {dims}, month, year ORDER BY row_no DESC) = 1
),
added AS (
    SELECT * FROM offers
    WHERE to_json([{dims}, month, year::VARCHAR]) NOT IN (SELECT to_json([{dims}, month, year::VARCHAR]) FROM stored)
    QUALIFY row_number() OVER (PARTITION BY {dims}, month, year ORDER BY drop_id, market DESC) = 1
),
refreshed AS (
    SELECT * FROM stored UNION ALL BY NAME SELECT * EXCLUDE (catalog_row_no) FROM added
),
history_rows AS (
    SELECT h.*, to_json([{dims}])::VARCHAR AS series,
        make_date(CASE WHEN year BETWEEN 1900 AND 9999 THEN year END, month_no, 1) AS period
    FROM volume_history h LEFT JOIN month_numbers ON abbreviation = lower(month)
),
observations AS (
    SELECT * FROM history_rows WHERE period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, period ORDER BY row_no DESC) = 1
),
measurements AS (
    SELECT * REPLACE (lower(keywords) AS keywords) FROM observations
    WHERE keywords IS NOT NULL AND search_volume IS NOT NULL
),
keyword_volumes AS (
    SELECT country, keywords, period, max(search_volume) AS volume FROM measurements GROUP BY ALL
)
