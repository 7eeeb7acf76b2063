WITH v AS (
    SELECT DISTINCT bid_id, Fuel, lower(regexp_replace(regexp_replace(Fuel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
    FROM bids
    WHERE Fuel NOT IN ('Coal', 'Natural Gas')
)
SELECT Fuel, CASE WHEN norm = 'coal' THEN 'Coal' ELSE 'Natural Gas' END AS canonical, count(*) AS n_rows
FROM v
WHERE norm IN ('coal', 'natural gas')
GROUP BY Fuel, norm
