SELECT * FROM (
WITH s AS (SELECT DISTINCT * FROM scores WHERE prediction IS NOT NULL)
SELECT company, sqrt(avg((prediction - Mc) * (prediction - Mc))) AS RMSE,
       CASE WHEN var_pop(Mc) * var_pop(prediction) = 0 THEN NULL
            ELSE covar_pop(Mc, prediction) * covar_pop(Mc, prediction) / (var_pop(Mc) * var_pop(prediction)) END AS Rsquared,
       avg(abs(prediction - Mc)) AS MAE
FROM s
WHERE company IS NOT NULL
GROUP BY company
) WHERE RMSE IS NOT NULL AND Rsquared IS NOT NULL AND MAE IS NOT NULL
