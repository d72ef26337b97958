-- Settled over paid per provider and charge month, settlements deduplicated and summed per payment.
WITH st AS (
  SELECT payment_id, sum(coalesce(monto_abonado, 0)) AS abonado
  FROM (SELECT DISTINCT * FROM settlements WHERE payment_id IS NOT NULL) GROUP BY payment_id),
p AS (SELECT DISTINCT * FROM payments
      WHERE estado_pago = 'OK' AND fecha_pago IS NOT NULL AND subscription_id IS NOT NULL),
sp AS (SELECT DISTINCT subscription_id, psp_id FROM subscriptions
       WHERE subscription_id IS NOT NULL AND psp_id IS NOT NULL),
j AS (SELECT sp.psp_id, CAST(date_trunc('month', p.fecha_pago) AS DATE) AS mes,
             p.monto_pagado, st.abonado
      FROM p JOIN sp ON sp.subscription_id = p.subscription_id
      LEFT JOIN st ON st.payment_id = p.payment_id),
a AS (SELECT psp_id, mes, count(*) AS pagos_ok, count(abonado) AS pagos_liquidados,
             CAST(coalesce(sum(monto_pagado) FILTER (WHERE abonado IS NOT NULL), 0)
                  AS DECIMAL(24,2)) AS monto_pagado_liquidado,
             CAST(coalesce(sum(abonado), 0) AS DECIMAL(24,2)) AS monto_abonado
      FROM j GROUP BY psp_id, mes)
SELECT a.psp_id, n.nombre_psp, a.mes, a.pagos_ok, a.pagos_liquidados,
       a.monto_pagado_liquidado, a.monto_abonado,
       CAST(a.monto_pagado_liquidado - a.monto_abonado AS DECIMAL(24,2)) AS comision,
       CASE WHEN a.monto_pagado_liquidado <> 0
            THEN CAST(a.monto_abonado AS DOUBLE) / CAST(a.monto_pagado_liquidado AS DOUBLE) END
         AS razon_abonado
FROM a LEFT JOIN (SELECT psp_id, nombre_psp FROM psp WHERE psp_id IS NOT NULL) n
  ON n.psp_id = a.psp_id
