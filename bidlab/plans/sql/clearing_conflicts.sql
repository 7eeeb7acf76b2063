WITH v AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date, Hour, Clearing
    FROM bids
    WHERE Clearing IS NOT NULL AND NOT isnan(Clearing)
)
SELECT date, Hour, count(*) AS n_values, min(Clearing) AS min_clearing, max(Clearing) AS max_clearing
FROM v
WHERE date IS NOT NULL
GROUP BY date, Hour
HAVING count(*) >= 2
