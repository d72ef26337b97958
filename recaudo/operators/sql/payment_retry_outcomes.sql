-- Months with a failed charge per subscription: charges on later days, and the first later success.
WITH m AS (
  SELECT *, CAST(date_trunc('month', fecha_pago) AS DATE) AS mes,
         coalesce(estado_pago = 'OK', false) AS ok
  FROM (SELECT DISTINCT * FROM payments
        WHERE subscription_id IS NOT NULL AND fecha_pago IS NOT NULL)),
f AS (SELECT subscription_id, mes, min(fecha_pago) AS primer_fallo
      FROM m WHERE NOT ok GROUP BY subscription_id, mes),
r AS (
  SELECT m.subscription_id, m.mes, count(*) AS intentos,
         count(*) FILTER (WHERE NOT m.ok) AS fallidos, f.primer_fallo,
         count(*) FILTER (WHERE m.fecha_pago > f.primer_fallo) AS reintentos,
         count(*) FILTER (WHERE m.fecha_pago > f.primer_fallo AND m.ok) AS reintentos_ok,
         min(m.fecha_pago) FILTER (WHERE m.fecha_pago > f.primer_fallo AND m.ok)
           AS fecha_recuperacion
  FROM m JOIN f ON f.subscription_id = m.subscription_id AND f.mes = m.mes
  GROUP BY m.subscription_id, m.mes, f.primer_fallo)
SELECT CAST(subscription_id AS BIGINT) AS subscription_id, mes,
       CAST(intentos AS BIGINT) AS intentos, CAST(fallidos AS BIGINT) AS fallidos,
       primer_fallo, CAST(reintentos AS BIGINT) AS reintentos,
       CAST(reintentos_ok AS BIGINT) AS reintentos_ok,
       fecha_recuperacion IS NOT NULL AS recuperado, fecha_recuperacion,
       CAST(fecha_recuperacion - primer_fallo AS INTEGER) AS dias_hasta_recuperar
FROM r
