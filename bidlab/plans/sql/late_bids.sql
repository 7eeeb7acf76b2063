WITH r AS (
    SELECT DISTINCT bid_id, CASE WHEN regexp_full_match(Date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(Date, '%Y/%m/%d')::DATE END AS date, received_at FROM bids
),
d AS (
    SELECT date, epoch(received_at) - (epoch(date::TIMESTAMP) + 86400) AS delay
    FROM r WHERE date IS NOT NULL
)
SELECT date, count(*) AS n_bids, count(*) FILTER (WHERE delay >= 0) AS n_late,
       max(floor(delay / 3600)) FILTER (WHERE delay >= 0)::BIGINT AS max_delay_hours
FROM d
GROUP BY date
