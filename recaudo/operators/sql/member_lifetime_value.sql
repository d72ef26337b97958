-- Per member: subscriptions, collected total, paying months and first and last charge.
WITH p AS (SELECT DISTINCT * FROM payments WHERE fecha_pago IS NOT NULL),
s AS (SELECT DISTINCT subscription_id, socio_id FROM subscriptions WHERE socio_id IS NOT NULL),
j AS (SELECT s.socio_id, p.* FROM p JOIN s ON s.subscription_id = p.subscription_id)
SELECT socio_id, count(DISTINCT subscription_id) AS suscripciones,
       CAST(coalesce(sum(monto_pagado) FILTER (WHERE estado_pago = 'OK'), 0) AS DECIMAL(24,2))
         AS pagado_ok,
       count(DISTINCT date_trunc('month', fecha_pago)) FILTER (WHERE estado_pago = 'OK')
         AS meses_con_pago,
       min(fecha_pago) AS primer_pago, max(fecha_pago) AS ultimo_pago
FROM j GROUP BY socio_id
