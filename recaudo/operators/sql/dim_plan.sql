-- Plans with empty validity dates.
SELECT plan_id AS plan_id_origen, nombre_plan, monto_mensual, periodicidad, tipo_plan,
       CAST(NULL AS DATE) AS fecha_inicio, CAST(NULL AS DATE) AS fecha_fin, TRUE AS activo
FROM planes
