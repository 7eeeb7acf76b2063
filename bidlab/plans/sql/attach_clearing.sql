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
indexed AS (
    SELECT fuel, company, PP, date, observed, Mc, prices,
           (row_number() OVER w)::INTEGER AS day_index,
           flatten([coalesce(lag(prices, 1) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE)), coalesce(lag(prices, 2) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE)), coalesce(lag(prices, 3) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE)), coalesce(lag(prices, 4) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE)), coalesce(lag(prices, 5) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE)), coalesce(lag(prices, 6) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE)), coalesce(lag(prices, 7) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE)), coalesce(lag(prices, 8) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE)), coalesce(lag(prices, 9) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE)), coalesce(lag(prices, 10) OVER w, list_transform(range(24), lambda x: NULL::DOUBLE))]) AS lag_prices
    FROM dense
    WINDOW w AS (PARTITION BY fuel, company, PP ORDER BY date)
),
lagged AS (
    SELECT fuel, company, PP, date, day_index, Mc, prices, lag_prices FROM indexed WHERE day_index > 10
),
meaned AS (
    SELECT fuel, company, PP, date, Mc, prices, lag_prices, list_avg(flatten([prices, lag_prices])) AS pr_mean
    FROM lagged
    WHERE Mc IS NOT NULL
),
imputed AS (
    SELECT fuel, company, PP, date, Mc,
           list_transform(prices, lambda x: coalesce(x, pr_mean)) AS prices,
           list_transform(lag_prices, lambda x: coalesce(x, pr_mean)) AS lag_prices,
           pr_mean
    FROM meaned
),
dclr AS (
    SELECT DISTINCT fuel, date, Hour, round(Clearing, 8) AS Clearing FROM hourly
),
stats AS (
    SELECT fuel, date, CASE WHEN count(Clearing) = count(*) THEN min(Clearing) END AS min_clr, CASE WHEN count(Clearing) = count(*) THEN avg(Clearing) END AS mean_clr, CASE WHEN count(Clearing) = count(*) THEN max(Clearing) END AS max_clr
    FROM dclr
    GROUP BY fuel, date
)
SELECT i.fuel, i.company, i.PP, i.date, s.min_clr, s.mean_clr, s.max_clr
FROM imputed i LEFT JOIN stats s ON s.fuel = i.fuel AND s.date = i.date
