SELECT bid_id, count(*) AS copies FROM bids GROUP BY bid_id HAVING count(*) > 1
