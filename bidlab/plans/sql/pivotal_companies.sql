WITH clean AS (
SELECT DISTINCT bid_id, CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date, Hour, Company, PP, Fuel,
       CASE WHEN isnan(Price) THEN NULL ELSE Price END AS Price, CASE WHEN isnan(Energy) THEN NULL ELSE Energy END AS Energy, CASE WHEN isnan(MC) THEN NULL ELSE MC END AS MC, CASE WHEN isnan(Clearing) THEN NULL ELSE Clearing END AS Clearing, received_at
FROM bids
WHERE PP IS NOT NULL AND CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END IS NOT NULL
), keyed AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(Company)), '\s+', ' ', 'g')) AS company_key, trim(regexp_replace(lower(nfc_normalize(Fuel)), '\s+', ' ', 'g')) AS fuel_key
    FROM clean
), spelling AS (
    SELECT company_key, Company
    FROM keyed
    WHERE Company IS NOT NULL
    GROUP BY company_key, Company
    QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY count(*) DESC, Company) = 1
), unified AS (
    SELECT bid_id, date, Hour, s.Company, PP, CASE fuel_key WHEN 'coal' THEN 'Coal' WHEN 'natural gas' THEN 'Natural Gas' ELSE Fuel END AS Fuel, Price, Energy, MC, Clearing, received_at
    FROM keyed LEFT JOIN spelling s USING (company_key)
), cleared AS (
    SELECT date, Hour, Clearing AS clearing
    FROM unified
    WHERE Clearing IS NOT NULL
    GROUP BY date, Hour, Clearing
    QUALIFY row_number() OVER (PARTITION BY date, Hour ORDER BY count(*) DESC, Clearing) = 1
), offers AS (
    SELECT b.date, b.Hour, b.Company AS company, b.Price, b.Energy, coalesce(b.MC, b.Price) AS cost, c.clearing
    FROM unified b JOIN cleared c USING (date, Hour)
    WHERE b.Price <> 0 AND b.Energy > 0
), hours AS (
    SELECT date, Hour, clearing, round(sum(Energy) FILTER (Price <= clearing), 3) AS accepted_energy
    FROM offers
    GROUP BY ALL
    HAVING accepted_energy > 0
), own AS (
    SELECT date, Hour, company, sum(Energy) AS energy, round(sum(sum(Energy)) OVER (PARTITION BY date, Hour) - sum(Energy), 3) AS others
    FROM offers
    GROUP BY date, Hour, company
)
SELECT date, Hour, company, round(energy, 3) AS offered_energy, accepted_energy, others / accepted_energy AS residual_supply, others < accepted_energy AS pivotal
FROM own JOIN hours USING (date, Hour)
WHERE company IS NOT NULL
