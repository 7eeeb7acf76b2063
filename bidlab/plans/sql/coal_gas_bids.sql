SELECT * FROM bids WHERE Fuel IN ('Coal', 'Natural Gas')
