-- Tenure in quarters of each staged subscription row at every paid quarter.
WITH q AS (
  SELECT DISTINCT subscription_id, CAST(year(fecha_pago) AS INTEGER) AS anio,
         CAST(quarter(fecha_pago) AS INTEGER) AS trimestre
  FROM payments WHERE fecha_pago IS NOT NULL
)
SELECT s.subscription_id, s.fecha_inicio, q.anio, q.trimestre,
       CASE WHEN (q.anio * 4 + q.trimestre)
                 - (year(s.fecha_inicio) * 4 + quarter(s.fecha_inicio)) >= 0
            THEN CAST((q.anio * 4 + q.trimestre)
                      - (year(s.fecha_inicio) * 4 + quarter(s.fecha_inicio)) + 1 AS INTEGER)
       END AS antiguedad
FROM subscriptions s JOIN q ON q.subscription_id = s.subscription_id
