SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL
