-- Quarterly base, cancellations, retention and churn of staged subscriptions.
WITH t AS ({{dim_time}}), b AS (
  SELECT t.anio, t.trimestre, count(*) AS base,
         count(*) FILTER (WHERE s.fecha_fin BETWEEN t.fecha_inicio_trimestre
                                                AND t.fecha_fin_trimestre) AS bajas
  FROM t JOIN subscriptions s
    ON s.fecha_inicio IS NOT NULL AND s.fecha_inicio <= t.fecha_fin_trimestre
   AND (s.fecha_fin IS NULL OR s.fecha_fin >= t.fecha_inicio_trimestre)
  GROUP BY t.anio, t.trimestre
)
SELECT anio, trimestre, base, bajas, 1.0 - CAST(bajas AS DOUBLE) / base AS retencion,
       CAST(bajas AS DOUBLE) / base AS churn
FROM b
