-- Successful payments not settled by the cut-off, aged in day buckets per provider.
WITH p AS (SELECT DISTINCT * FROM payments
           WHERE estado_pago = 'OK' AND fecha_pago <= DATE '2025-12-31'),
open AS (
  SELECT p.* FROM p
  WHERE NOT EXISTS (SELECT 1 FROM settlements st WHERE st.payment_id = p.payment_id
                    AND st.fecha_abono <= DATE '2025-12-31')
),
s AS (SELECT DISTINCT subscription_id, psp_id FROM subscriptions),
a AS (
  SELECT s.psp_id, o.monto_pagado, DATE '2025-12-31' - o.fecha_pago AS dias
  FROM open o LEFT JOIN s ON s.subscription_id = o.subscription_id
)
SELECT psp_id,
       CASE WHEN dias <= 30 THEN '0-30' WHEN dias <= 60 THEN '31-60' WHEN dias <= 90 THEN '61-90'
            WHEN dias <= 180 THEN '91-180' ELSE '181+' END AS tramo,
       count(*) AS pagos, CAST(sum(monto_pagado) AS DECIMAL(24,2)) AS monto
FROM a GROUP BY 1, 2
