SELECT 'Company' AS "column", v AS value, (row_number() OVER (ORDER BY v))::INTEGER AS code
FROM (SELECT DISTINCT Company AS v FROM bids WHERE Company IS NOT NULL)
UNION ALL
SELECT 'PP' AS "column", v AS value, (row_number() OVER (ORDER BY v))::INTEGER AS code
FROM (SELECT DISTINCT PP AS v FROM bids WHERE PP IS NOT NULL)
