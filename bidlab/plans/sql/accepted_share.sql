WITH offered AS (
    SELECT DISTINCT bid_id, Fuel AS fuel, Company AS company, PP, CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date, Hour, Price,
           CASE WHEN isnan(Energy) THEN NULL ELSE Energy END AS Energy, CASE WHEN isnan(Clearing) THEN NULL ELSE Clearing END AS Clearing
    FROM bids
    WHERE Fuel IN ('Coal', 'Natural Gas') AND Price IS NOT NULL AND NOT isnan(Price) AND Price <> 0
),
daily AS (
    SELECT fuel, company, PP, date,
           count(*) AS n_bids,
           count(*) FILTER (WHERE Price <= Clearing) AS n_in_merit,
           sum(Energy) AS energy,
           sum(Energy) FILTER (WHERE Price <= Clearing) AS energy_in_merit
    FROM offered
    WHERE date IS NOT NULL AND company IS NOT NULL AND PP IS NOT NULL AND Clearing IS NOT NULL
    GROUP BY fuel, company, PP, date
)
SELECT fuel, company, PP, date, n_bids, n_in_merit, energy, energy_in_merit,
       CASE WHEN energy <> 0 THEN coalesce(energy_in_merit, 0) / energy END AS in_merit_share
FROM daily
