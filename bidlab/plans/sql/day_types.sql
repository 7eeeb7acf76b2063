WITH days AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date FROM bids WHERE CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END IS NOT NULL
),
hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL)
SELECT d.date, CASE WHEN isodow(d.date) <= 5 AND h.holiday IS NULL THEN 'wrkday' ELSE 'hlday' END AS daytype
FROM days d LEFT JOIN hol h ON h.holiday = d.date
