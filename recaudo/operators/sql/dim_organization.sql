-- Organizations, keyed by the global order of natural id then attributes.
SELECT organizacion_id AS organizacion_id_origen, nombre_org, rut, region, segmento,
       fecha_ingreso, TRUE AS activo
FROM organizaciones
