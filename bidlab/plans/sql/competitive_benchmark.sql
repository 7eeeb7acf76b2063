WITH clean AS (
SELECT DISTINCT bid_id, CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date, Hour, Company, PP, Fuel,
       CASE WHEN isnan(Price) THEN NULL ELSE Price END AS Price, CASE WHEN isnan(Energy) THEN NULL ELSE Energy END AS Energy, CASE WHEN isnan(MC) THEN NULL ELSE MC END AS MC, CASE WHEN isnan(Clearing) THEN NULL ELSE Clearing END AS Clearing, received_at
FROM bids
WHERE PP IS NOT NULL AND CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END IS NOT NULL
), cleared AS (
    SELECT date, Hour, Clearing AS clearing
    FROM clean
    WHERE Clearing IS NOT NULL
    GROUP BY date, Hour, Clearing
    QUALIFY row_number() OVER (PARTITION BY date, Hour ORDER BY count(*) DESC, Clearing) = 1
), offers AS (
    SELECT b.date, b.Hour, b.Company AS company, b.Price, b.Energy, coalesce(b.MC, b.Price) AS cost, c.clearing
    FROM clean b JOIN cleared c USING (date, Hour)
    WHERE b.Price <> 0 AND b.Energy > 0
), hours AS (
    SELECT date, Hour, clearing, round(sum(Energy) FILTER (Price <= clearing), 3) AS accepted_energy
    FROM offers
    GROUP BY ALL
    HAVING accepted_energy > 0
), supply AS (
    SELECT date, Hour, cost, round(sum(sum(Energy)) OVER (PARTITION BY date, Hour ORDER BY cost), 3) AS up_to
    FROM offers
    GROUP BY date, Hour, cost
), priced AS (
    SELECT date, Hour, clearing, accepted_energy, min(cost) AS competitive_price
    FROM supply JOIN hours USING (date, Hour)
    WHERE up_to >= accepted_energy
    GROUP BY ALL
)
SELECT *, clearing - competitive_price AS markup, (clearing - competitive_price) / nullif(clearing, 0) AS lerner
FROM priced
