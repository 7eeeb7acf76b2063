SELECT bid_id, CASE WHEN isnan(Price) THEN NULL ELSE Price END AS Price, CASE WHEN isnan(Energy) THEN NULL ELSE Energy END AS Energy, CASE WHEN isnan(MC) THEN NULL ELSE MC END AS MC, CASE WHEN isnan(Clearing) THEN NULL ELSE Clearing END AS Clearing FROM bids
