WITH b AS (
    SELECT DISTINCT bid_id, CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date, Hour, Fuel, Company, PP,
           CASE WHEN NOT isnan(Price) THEN Price END AS Price, CASE WHEN NOT isnan(Clearing) THEN Clearing END AS Clearing
    FROM bids
), c AS (
    SELECT date, Hour, Clearing AS clearing
    FROM b
    WHERE date IS NOT NULL AND Clearing IS NOT NULL
    GROUP BY date, Hour, Clearing
    QUALIFY row_number() OVER (PARTITION BY date, Hour ORDER BY count(*) DESC, Clearing) = 1
), o AS (
    SELECT DISTINCT b.date, b.Hour, b.Fuel AS fuel, b.Company AS company, b.PP, b.Price AS price, c.clearing
    FROM b JOIN c USING (date, Hour)
    WHERE b.Company IS NOT NULL AND b.PP IS NOT NULL AND b.Price <> 0 AND b.Price <= c.clearing
)
SELECT * FROM o QUALIFY rank() OVER (PARTITION BY date, Hour ORDER BY price DESC) = 1
