WITH s AS (SELECT DISTINCT * FROM scores WHERE prediction IS NOT NULL),
r AS (
    SELECT min(Mc) AS x0, max(Mc) AS x1, min(prediction) AS y0, max(prediction) AS y1 FROM s
),
ax AS (
    SELECT CASE WHEN x1 = x0 THEN 1.0 ELSE (x1 - x0) / 30 END AS wx,
           CASE WHEN y1 = y0 THEN 1.0 ELSE (y1 - y0) / 30 END AS wy, x0, y0
    FROM r
),
o AS (SELECT wx, wy, floor(x0 / wx) * wx AS ox, floor(y0 / wy) * wy AS oy FROM ax),
uv AS (
    SELECT (s.Mc - o.ox) / o.wx AS u, (s.prediction - o.oy) / (o.wy * sqrt(3)) AS v, o.*
    FROM s, o
),
c AS (
    SELECT *, floor(u + 0.5) AS au, floor(v + 0.5) AS av, floor(u) + 0.5 AS bu, floor(v) + 0.5 AS bv FROM uv
),
pick AS (
    SELECT *, (u - au) * (u - au) + 3 * (v - av) * (v - av) <= (u - bu) * (u - bu) + 3 * (v - bv) * (v - bv) AS first
    FROM c
)
SELECT ox + CASE WHEN first THEN au ELSE bu END * wx AS cx,
       oy + CASE WHEN first THEN av ELSE bv END * wy * sqrt(3) AS cy,
       count(*) AS count
FROM pick
GROUP BY 1, 2
