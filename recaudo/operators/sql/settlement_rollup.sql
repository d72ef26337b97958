-- Settlements reduced per payment.
SELECT payment_id, count(*) AS partes,
       CAST(sum(coalesce(monto_abonado, 0)) AS DECIMAL(24,2)) AS monto_abonado,
       CAST(sum(dias_hasta_abono) AS BIGINT) AS dias_suma,
       count(dias_hasta_abono) AS dias_n,
       CASE WHEN count(dias_hasta_abono) > 0
            THEN CAST(sum(dias_hasta_abono) AS DOUBLE) / count(dias_hasta_abono) END
         AS dias_promedio,
       min(fecha_abono) AS primera_fecha_abono, max(fecha_abono) AS ultima_fecha_abono
FROM settlements WHERE payment_id IS NOT NULL
GROUP BY payment_id
