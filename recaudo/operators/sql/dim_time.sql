-- Quarters holding a dated payment, keyed in chronological order.
WITH q AS (
  SELECT DISTINCT CAST(year(fecha_pago) AS INTEGER) AS anio,
                  CAST(quarter(fecha_pago) AS INTEGER) AS trimestre
  FROM payments WHERE fecha_pago IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY anio, trimestre) AS BIGINT) AS tiempo_key,
       anio, trimestre,
       make_date(anio, trimestre * 3 - 2, 1) AS fecha_inicio_trimestre,
       CAST(make_date(anio, trimestre * 3 - 2, 1) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
         AS fecha_fin_trimestre,
       'T' || trimestre || ' ' || anio AS nombre_trimestre,
       trimestre = 1 AS es_primer_trimestre,
       trimestre = 4 AS es_ultimo_trimestre
FROM q
