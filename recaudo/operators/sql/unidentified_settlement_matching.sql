-- Each settlement of an unknown payment with every unsettled payment that fits it, compared pair by pair.
WITH unknown AS (
    SELECT DISTINCT settlement_id, monto_abonado, fecha_abono - dias_hasta_abono AS dia
    FROM settlements s
    WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = s.payment_id)
), pairs AS (
    SELECT DISTINCT u.settlement_id, p.payment_id
    FROM unknown u JOIN payments p
      ON p.estado_pago = 'OK' AND p.monto_pagado = u.monto_abonado AND p.fecha_pago = u.dia
    WHERE p.payment_id NOT IN (SELECT payment_id FROM settlements WHERE payment_id IS NOT NULL)
), single AS (
    SELECT settlement_id, min(payment_id) AS payment_id FROM pairs GROUP BY settlement_id HAVING count(*) = 1
)
SELECT u.settlement_id, u.monto_abonado,
       coalesce((SELECT list(payment_id ORDER BY payment_id) FROM pairs c WHERE c.settlement_id = u.settlement_id), []) AS candidatos,
       (SELECT payment_id FROM single o WHERE o.settlement_id = u.settlement_id
           AND (SELECT count(*) FROM pairs c WHERE c.payment_id = o.payment_id) = 1) AS payment_id_propuesto
FROM unknown u
