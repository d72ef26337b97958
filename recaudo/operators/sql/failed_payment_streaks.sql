-- Failure streaks per subscription: gaps and islands over the whole ordered history.
WITH r AS (
  SELECT DISTINCT * FROM payments
  WHERE subscription_id IS NOT NULL AND fecha_pago IS NOT NULL
), o AS (
  SELECT subscription_id, fecha_pago, coalesce(estado_pago = 'OK', false) AS ok,
         row_number() OVER (PARTITION BY subscription_id
                            ORDER BY fecha_pago, payment_id, estado_pago NULLS FIRST) AS rn
  FROM r
), g AS (
  SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END)
              OVER (PARTITION BY subscription_id ORDER BY rn) AS grp
  FROM o
), runs AS (
  SELECT subscription_id, grp, count(*) FILTER (WHERE NOT ok) AS f FROM g GROUP BY 1, 2
), s AS (
  SELECT subscription_id, count(*) AS intentos, max(fecha_pago) FILTER (WHERE ok) AS ultimo_ok
  FROM o GROUP BY 1
), x AS (
  SELECT subscription_id, max(f) AS racha_maxima, arg_max(f, grp) AS racha_actual
  FROM runs GROUP BY 1
)
SELECT s.subscription_id, s.intentos, x.racha_maxima, x.racha_actual, s.ultimo_ok
FROM s JOIN x USING (subscription_id)
