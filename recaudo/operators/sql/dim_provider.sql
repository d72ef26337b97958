-- Payment providers.
SELECT psp_id AS psp_id_origen, nombre_psp, pais, tipo_conciliacion, TRUE AS activo
FROM psp
