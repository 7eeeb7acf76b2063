SELECT bid_id, Date, Hour, Company, PP, Price, Energy, MC, Clearing
FROM bids
WHERE Fuel = 'Coal' AND Price IS NOT NULL AND NOT isnan(Price) AND Price <> 0
