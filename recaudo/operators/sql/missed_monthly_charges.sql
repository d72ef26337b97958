-- Months of live subscriptions, 2019-01 to 2025-12, with no charge attempt at all.
WITH spans AS (
  SELECT DISTINCT subscription_id,
         greatest(CAST(date_trunc('month', fecha_inicio) AS DATE), DATE '2019-01-01') AS desde,
         CAST(date_trunc('month', coalesce(fecha_fin, DATE '2025-12-01')) AS DATE) AS hasta
  FROM subscriptions
  WHERE fecha_inicio IS NOT NULL AND (fecha_fin IS NULL OR fecha_fin >= fecha_inicio)
), months AS (
  SELECT DISTINCT subscription_id, CAST(m AS DATE) AS mes
  FROM spans, generate_series(CAST(desde AS TIMESTAMP), CAST(hasta AS TIMESTAMP),
                              INTERVAL 1 MONTH) AS t(m)
  WHERE desde <= hasta
)
SELECT subscription_id, mes FROM months
WHERE NOT EXISTS (
  SELECT 1 FROM payments p
  WHERE p.subscription_id = months.subscription_id
    AND CAST(date_trunc('month', p.fecha_pago) AS DATE) = months.mes)
