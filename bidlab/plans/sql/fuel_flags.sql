SELECT bid_id, Fuel,
       CASE WHEN Fuel = 'Coal' THEN 1 ELSE 0 END AS coal,
       CASE WHEN Fuel = 'Natural Gas' THEN 1 ELSE 0 END AS gas
FROM bids
