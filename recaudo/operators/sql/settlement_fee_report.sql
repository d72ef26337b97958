-- Paid against settled per successful payment row: fees, shortfalls, over-settlement.
WITH r AS ({{settlement_rollup}}),
p AS (SELECT DISTINCT * FROM payments WHERE estado_pago = 'OK'),
j AS (
  SELECT p.payment_id, p.fecha_pago, p.monto_pagado, r.payment_id IS NOT NULL AS settled,
         CAST(coalesce(r.monto_abonado, 0) AS DECIMAL(24,2)) AS abonado
  FROM p LEFT JOIN r ON r.payment_id = p.payment_id
)
SELECT payment_id, fecha_pago, monto_pagado, abonado,
       CAST(monto_pagado - abonado AS DECIMAL(24,2)) AS diferencia,
       CASE WHEN NOT settled THEN 'sin_abono'
            WHEN monto_pagado - abonado = 0 THEN 'completo'
            WHEN monto_pagado - abonado > 0 THEN 'comision'
            WHEN monto_pagado - abonado < 0 THEN 'exceso' END AS clase
FROM j
