WITH p AS (SELECT bid_id, Date AS raw, CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS parsed FROM bids)
SELECT bid_id, raw AS date_text,
       try_strptime('2018/' || month(parsed) || '/' || day(parsed), '%Y/%m/%d')::DATE AS market_date
FROM p
