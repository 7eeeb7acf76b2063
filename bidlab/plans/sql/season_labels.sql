WITH days AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date FROM bids WHERE CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END IS NOT NULL
)
SELECT date, CASE WHEN month(date) IN (12, 1, 2) THEN 'wint' WHEN month(date) IN (3, 4, 5) THEN 'spr' WHEN month(date) IN (6, 7, 8) THEN 'sum' ELSE 'aut' END AS season FROM days
