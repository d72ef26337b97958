-- Payments without a subscription and settlements without a payment, per year.
SELECT 'pago_sin_suscripcion' AS tipo, CAST(year(p.fecha_pago) AS INTEGER) AS anio,
       count(*) AS filas, count(DISTINCT p.payment_id) AS ids,
       CAST(sum(p.monto_pagado) AS DECIMAL(24,2)) AS monto
FROM payments p
WHERE p.subscription_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = p.subscription_id)
GROUP BY 2
UNION ALL
SELECT 'abono_sin_pago', CAST(year(st.fecha_abono) AS INTEGER), count(*),
       count(DISTINCT st.settlement_id), CAST(sum(st.monto_abonado) AS DECIMAL(24,2))
FROM settlements st
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = st.payment_id)
GROUP BY 2
