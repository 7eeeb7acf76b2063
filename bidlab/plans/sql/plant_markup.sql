WITH offered AS (
    SELECT DISTINCT bid_id, Fuel AS fuel, Company AS company, PP, CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date, Hour, Price,
           CASE WHEN isnan(MC) THEN NULL ELSE MC END AS MC
    FROM bids
    WHERE Fuel IN ('Coal', 'Natural Gas') AND Price IS NOT NULL AND NOT isnan(Price) AND Price <> 0
),
hourly AS (
    SELECT fuel, company, PP, date, Hour, avg(Price) AS Price, avg(MC) AS MC
    FROM offered
    WHERE date IS NOT NULL
    GROUP BY fuel, company, PP, date, Hour
),
daily AS (
    SELECT fuel, company, PP, date, count(Price) AS n_hours, avg(Price) AS mean_price, avg(MC) AS Mc
    FROM hourly
    WHERE company IS NOT NULL AND PP IS NOT NULL
    GROUP BY fuel, company, PP, date
)
SELECT fuel, company, PP, date, n_hours, mean_price, Mc,
       mean_price - Mc AS markup,
       CASE WHEN mean_price <> 0 THEN (mean_price - Mc) / mean_price END AS lerner
FROM daily
