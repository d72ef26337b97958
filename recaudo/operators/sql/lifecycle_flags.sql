-- Retained and churned flags of each staged subscription row per paid quarter.
WITH q AS (
  SELECT DISTINCT subscription_id, CAST(year(fecha_pago) AS INTEGER) AS anio,
         CAST(quarter(fecha_pago) AS INTEGER) AS trimestre
  FROM payments WHERE fecha_pago IS NOT NULL
), b AS (
  SELECT *, make_date(anio, trimestre * 3 - 2, 1) AS q_start,
         CAST(make_date(anio, trimestre * 3 - 2, 1) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
           AS q_end
  FROM q
)
SELECT s.subscription_id, b.anio, b.trimestre, s.fecha_fin,
       (s.fecha_fin IS NULL OR s.fecha_fin > b.q_end) AS retenida,
       coalesce(s.fecha_fin BETWEEN b.q_start AND b.q_end, false) AS baja
FROM subscriptions s JOIN b ON b.subscription_id = s.subscription_id
