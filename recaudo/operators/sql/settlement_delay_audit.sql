-- Stated settlement delay against the dates, with late settlements flagged.
WITH st AS (SELECT DISTINCT * FROM settlements), p AS (SELECT DISTINCT * FROM payments),
j AS (
  SELECT st.settlement_id, st.payment_id, p.fecha_pago, st.fecha_abono, st.dias_hasta_abono,
         CAST(st.fecha_abono - p.fecha_pago AS INTEGER) AS dias_reales
  FROM st JOIN p ON p.payment_id = st.payment_id
)
SELECT *, dias_hasta_abono = dias_reales AS coincide, dias_reales > 90 AS tardio FROM j
