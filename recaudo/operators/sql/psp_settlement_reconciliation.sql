-- Collected successfully against settled, per provider and quarter.
WITH s AS (SELECT DISTINCT subscription_id, psp_id FROM subscriptions),
st AS (SELECT payment_id, count(*) AS n, sum(coalesce(monto_abonado, 0)) AS abonado
       FROM settlements GROUP BY payment_id),
p AS (
  SELECT s.psp_id, CAST(year(p.fecha_pago) AS INTEGER) AS anio,
         CAST(quarter(p.fecha_pago) AS INTEGER) AS trimestre,
         p.estado_pago = 'OK' AS ok, p.monto_pagado, coalesce(st.abonado, 0) AS abonado,
         st.n IS NOT NULL AS settled
  FROM payments p
  LEFT JOIN s ON s.subscription_id = p.subscription_id
  LEFT JOIN st ON st.payment_id = p.payment_id
  WHERE p.fecha_pago IS NOT NULL
)
SELECT psp_id, anio, trimestre,
       CAST(sum(monto_pagado) FILTER (WHERE ok) AS DECIMAL(24,2)) AS cobrado_ok,
       CAST(sum(abonado) AS DECIMAL(24,2)) AS abonado,
       CAST(sum(monto_pagado) FILTER (WHERE ok) - sum(abonado) AS DECIMAL(24,2))
         AS diferencia,
       count(*) FILTER (WHERE ok AND NOT settled) AS pagos_ok_sin_abono,
       count(*) FILTER (WHERE NOT coalesce(ok, false) AND settled) AS abonos_de_fallidos
FROM p GROUP BY psp_id, anio, trimestre
