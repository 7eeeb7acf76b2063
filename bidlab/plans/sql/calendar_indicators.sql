WITH days AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date FROM bids WHERE CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END IS NOT NULL
),
hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL)
SELECT d.date,
       CASE WHEN month(d.date) IN (12, 1, 2) THEN 1 ELSE 0 END AS winter,
       CASE WHEN month(d.date) IN (6, 7, 8) THEN 1 ELSE 0 END AS summer,
       CASE WHEN month(d.date) IN (9, 10, 11) THEN 1 ELSE 0 END AS autumn,
       CASE WHEN month(d.date) IN (3, 4, 5) THEN 1 ELSE 0 END AS spring,
       CASE WHEN isodow(d.date) <= 5 AND h.holiday IS NULL THEN 1 ELSE 0 END AS workday,
       CASE WHEN isodow(d.date) <= 5 AND h.holiday IS NULL THEN 0 ELSE 1 END AS holiday
FROM days d LEFT JOIN hol h ON h.holiday = d.date
