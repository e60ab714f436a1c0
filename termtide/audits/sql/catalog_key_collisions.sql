SELECT {dims}, count(*) AS entries, count(DISTINCT market) AS markets, max(market) AS winning_market,
    last(row_no ORDER BY market, row_no) AS winning_row_no
FROM entries
GROUP BY {dims}
HAVING count(*) > 1
