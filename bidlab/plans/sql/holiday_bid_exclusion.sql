WITH hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL)
SELECT b.bid_id, b.Date, b.Hour, b.PP, b.Price
FROM bids b
LEFT JOIN hol h ON h.holiday = CASE WHEN regexp_full_match(b.Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(b.Date, '%Y/%m/%d')::DATE END
WHERE h.holiday IS NULL
