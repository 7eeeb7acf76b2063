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
),
daily_lists AS (
    SELECT fuel, company, PP, date, avg(MC) AS Mc, list(Price ORDER BY Hour) AS ps
    FROM hourly
    WHERE company IS NOT NULL AND PP IS NOT NULL
    GROUP BY fuel, company, PP, date
),
daily AS (
    SELECT fuel, company, PP, date, Mc, list_transform(range(1, 25), lambda i: ps[i]) AS prices
    FROM daily_lists
),
bounds AS (
    SELECT fuel, date_trunc('month', date)::DATE AS month_start, min(date) AS first_day, max(date) AS last_day
    FROM hourly
    GROUP BY fuel, date_trunc('month', date)::DATE
),
cal AS (
    SELECT fuel, unnest(generate_series(month_start, last_day, INTERVAL 1 DAY))::DATE AS date
    FROM bounds
),
plants AS (SELECT DISTINCT fuel, company, PP FROM daily),
dense AS (
    SELECT p.fuel, p.company, p.PP, c.date, d.date IS NOT NULL AS observed, d.Mc,
           coalesce(d.prices, list_transform(range(24), lambda x: NULL::DOUBLE)) AS prices
    FROM plants p
    JOIN cal c ON c.fuel = p.fuel
    LEFT JOIN daily d ON d.fuel = p.fuel AND d.company = p.company AND d.PP = p.PP AND d.date = c.date
),
flagged AS (
    SELECT fuel, company, PP, date,
           Mc IS NOT NULL AND len(list_filter(prices, lambda x: x IS NOT NULL)) = 24 AS complete
    FROM dense
),
counts AS (
    SELECT fuel, company, count(*) FILTER (WHERE complete) AS not_na, count(*) FILTER (WHERE NOT complete) AS na
    FROM flagged
    GROUP BY fuel, company
)
SELECT fuel, company, not_na, na, na::DOUBLE / (na + not_na) AS na_rate
FROM counts
WHERE na > 0 AND not_na > 0
