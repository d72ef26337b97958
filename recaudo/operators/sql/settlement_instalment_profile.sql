-- Settled payments per provider, charge month and instalment count, with days from first to last instalment.
WITH st AS (
  SELECT payment_id, count(*) AS partes, sum(coalesce(monto_abonado, 0)) AS abonado,
         max(fecha_abono) - min(fecha_abono) AS dias
  FROM (SELECT DISTINCT * FROM settlements WHERE payment_id IS NOT NULL) GROUP BY payment_id),
c AS (SELECT DISTINCT payment_id, subscription_id,
             CAST(date_trunc('month', fecha_pago) AS DATE) AS mes
      FROM payments WHERE fecha_pago IS NOT NULL AND subscription_id IS NOT NULL),
sp AS (SELECT DISTINCT subscription_id, psp_id FROM subscriptions
       WHERE subscription_id IS NOT NULL AND psp_id IS NOT NULL)
SELECT sp.psp_id, c.mes, CAST(st.partes AS BIGINT) AS partes, CAST(count(*) AS BIGINT) AS pagos,
       CAST(sum(st.abonado) AS DECIMAL(24,2)) AS monto_abonado,
       avg(st.dias) AS dias_entre_promedio, CAST(max(st.dias) AS INTEGER) AS dias_entre_max
FROM c JOIN st ON st.payment_id = c.payment_id
JOIN sp ON sp.subscription_id = c.subscription_id
GROUP BY sp.psp_id, c.mes, st.partes
