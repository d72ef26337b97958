-- Recruiters.
SELECT captador_id AS captador_id_origen, nombre_captador, canal, tipo_captacion, campania,
       fecha_inicio_campania
FROM captadores
