WITH offered AS (
    SELECT DISTINCT bid_id, Fuel AS fuel, Company AS company, PP, CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date, Hour, Price,
           CASE WHEN isnan(Energy) THEN NULL ELSE Energy END AS Energy, CASE WHEN isnan(Clearing) THEN NULL ELSE Clearing END AS Clearing, CASE WHEN isnan(MC) THEN NULL ELSE MC END AS MC
    FROM bids
    WHERE Fuel IN ('Coal', 'Natural Gas') AND Price IS NOT NULL AND NOT isnan(Price) AND Price <> 0
),
hourly AS (
    SELECT fuel, company, PP, date, Hour,
           avg(Price) AS Price, avg(Energy) AS Energy, avg(Clearing) AS Clearing, avg(MC) AS MC
    FROM offered
    WHERE date IS NOT NULL
    GROUP BY fuel, company, PP, date, Hour
)
SELECT fuel, company, PP, date, [max(Price) FILTER (WHERE Hour = 1), max(Price) FILTER (WHERE Hour = 2), max(Price) FILTER (WHERE Hour = 3), max(Price) FILTER (WHERE Hour = 4), max(Price) FILTER (WHERE Hour = 5), max(Price) FILTER (WHERE Hour = 6), max(Price) FILTER (WHERE Hour = 7), max(Price) FILTER (WHERE Hour = 8), max(Price) FILTER (WHERE Hour = 9), max(Price) FILTER (WHERE Hour = 10), max(Price) FILTER (WHERE Hour = 11), max(Price) FILTER (WHERE Hour = 12), max(Price) FILTER (WHERE Hour = 13), max(Price) FILTER (WHERE Hour = 14), max(Price) FILTER (WHERE Hour = 15), max(Price) FILTER (WHERE Hour = 16), max(Price) FILTER (WHERE Hour = 17), max(Price) FILTER (WHERE Hour = 18), max(Price) FILTER (WHERE Hour = 19), max(Price) FILTER (WHERE Hour = 20), max(Price) FILTER (WHERE Hour = 21), max(Price) FILTER (WHERE Hour = 22), max(Price) FILTER (WHERE Hour = 23), max(Price) FILTER (WHERE Hour = 24)] AS prices
FROM hourly
WHERE company IS NOT NULL AND PP IS NOT NULL
GROUP BY fuel, company, PP, date
