-- Subscriptions left-joined to payments, payments left-joined to settlements.
SELECT s.subscription_id, s.organizacion_id, s.plan_id, s.metodopago_id, s.psp_id,
       s.socio_id, s.captador_id, p.fecha_pago, p.monto_intentado, p.monto_pagado,
       p.estado_pago, coalesce(st.monto_abonado, CAST(0 AS DECIMAL(14,2))) AS monto_abonado,
       st.dias_hasta_abono
FROM subscriptions s
LEFT JOIN payments p ON p.subscription_id = s.subscription_id
LEFT JOIN settlements st ON st.payment_id = p.payment_id
