-- Charges dated before their subscription started or after it ended.
WITH v AS (SELECT DISTINCT subscription_id, fecha_inicio, fecha_fin FROM subscriptions)
SELECT p.payment_id, p.subscription_id, p.fecha_pago, v.fecha_inicio, v.fecha_fin,
       CASE WHEN v.fecha_inicio IS NOT NULL AND p.fecha_pago < v.fecha_inicio THEN 'antes'
            ELSE 'despues' END AS posicion
FROM payments p JOIN v ON v.subscription_id = p.subscription_id
WHERE p.fecha_pago IS NOT NULL
  AND ((v.fecha_inicio IS NOT NULL AND p.fecha_pago < v.fecha_inicio)
       OR (v.fecha_fin IS NOT NULL AND p.fecha_pago > v.fecha_fin))
