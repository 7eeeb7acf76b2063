SELECT DISTINCT bid_id, Date, PP, CASE WHEN PP IS NULL THEN 'no_plant' ELSE 'bad_date' END AS reason
FROM bids
WHERE PP IS NULL OR CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END IS NULL
