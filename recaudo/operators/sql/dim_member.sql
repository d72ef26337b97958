-- Members with hashed tax ids, one open version per staged row, as of 2026-01-01.
WITH m AS (
  SELECT socio_id AS socio_id_origen, md5(coalesce(rut, '')) AS rut_hash, genero, edad,
         comuna, fecha_ingreso, estado,
         coalesce(fecha_ingreso, DATE '2026-01-01') AS fecha_inicio_vigencia,
         CAST(NULL AS DATE) AS fecha_fin_vigencia, TRUE AS is_current
  FROM socios
)
SELECT *
FROM m
