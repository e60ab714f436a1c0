SELECT {dims}, year,
    max(search_volume) FILTER (month(period) = 1) AS volume_jan,
    max(search_volume) FILTER (month(period) = 2) AS volume_feb,
    max(search_volume) FILTER (month(period) = 3) AS volume_mar,
    max(search_volume) FILTER (month(period) = 4) AS volume_apr,
    max(search_volume) FILTER (month(period) = 5) AS volume_may,
    max(search_volume) FILTER (month(period) = 6) AS volume_jun,
    max(search_volume) FILTER (month(period) = 7) AS volume_jul,
    max(search_volume) FILTER (month(period) = 8) AS volume_aug,
    max(search_volume) FILTER (month(period) = 9) AS volume_sep,
    max(search_volume) FILTER (month(period) = 10) AS volume_oct,
    max(search_volume) FILTER (month(period) = 11) AS volume_nov,
    max(search_volume) FILTER (month(period) = 12) AS volume_dec,
    count(search_volume)::INT AS months_filled,
    sum(search_volume)::BIGINT AS total
FROM observations
GROUP BY {dims}, year
