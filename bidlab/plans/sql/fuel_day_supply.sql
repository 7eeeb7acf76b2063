WITH offered AS (
    SELECT DISTINCT bid_id, Fuel AS fuel, Company AS company, PP, CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date, Hour, Price,
           CASE WHEN isnan(Energy) THEN NULL ELSE Energy END AS Energy
    FROM bids
    WHERE Fuel IN ('Coal', 'Natural Gas') AND Price IS NOT NULL AND NOT isnan(Price) AND Price <> 0
)
SELECT fuel, date, Hour,
       count(DISTINCT CASE WHEN company IS NOT NULL AND PP IS NOT NULL THEN row(company, PP) END) AS n_plants,
       count(*) AS n_bids,
       sum(Energy) AS energy,
       avg(Price) AS mean_price,
       CASE WHEN sum(Energy) <> 0 THEN sum(Price * Energy) / sum(Energy) END AS weighted_price
FROM offered
WHERE date IS NOT NULL
GROUP BY fuel, date, Hour
