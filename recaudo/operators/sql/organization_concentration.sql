-- Per quarter: collections held by organizations and by members, top-k shares and Herfindahl index.
WITH p AS (SELECT DISTINCT * FROM payments
           WHERE estado_pago = 'OK' AND fecha_pago IS NOT NULL AND subscription_id IS NOT NULL),
ps AS (SELECT subscription_id, year(fecha_pago) AS anio, quarter(fecha_pago) AS trimestre,
              coalesce(sum(monto_pagado), 0) AS x
       FROM p GROUP BY subscription_id, anio, trimestre),
so AS (SELECT DISTINCT subscription_id, organizacion_id AS h FROM subscriptions
       WHERE subscription_id IS NOT NULL AND organizacion_id IS NOT NULL),
sm AS (SELECT DISTINCT subscription_id, socio_id AS h FROM subscriptions
       WHERE subscription_id IS NOT NULL AND socio_id IS NOT NULL),
o AS (SELECT anio, trimestre, h, sum(x) AS x FROM ps JOIN so USING (subscription_id)
      GROUP BY anio, trimestre, h),
m AS (SELECT anio, trimestre, h, sum(x) AS x FROM ps JOIN sm USING (subscription_id)
      GROUP BY anio, trimestre, h),
oa AS (SELECT anio, trimestre, CAST(sum(x) AS DECIMAL(24,2)) AS total, count(*) AS n,
              sum(CAST(x AS DOUBLE) * CAST(x AS DOUBLE)) AS sq,
              sum(x) FILTER (WHERE r <= 5) AS top
       FROM (SELECT *, row_number() OVER (PARTITION BY anio, trimestre ORDER BY x DESC) AS r
             FROM o) GROUP BY anio, trimestre),
ma AS (SELECT anio, trimestre, CAST(sum(x) AS DECIMAL(24,2)) AS total, count(*) AS n,
              sum(CAST(x AS DOUBLE) * CAST(x AS DOUBLE)) AS sq,
              sum(x) FILTER (WHERE r <= 10) AS top
       FROM (SELECT *, row_number() OVER (PARTITION BY anio, trimestre ORDER BY x DESC) AS r
             FROM m) GROUP BY anio, trimestre)
SELECT CAST(coalesce(oa.anio, ma.anio) AS INTEGER) AS anio,
       CAST(coalesce(oa.trimestre, ma.trimestre) AS INTEGER) AS trimestre,
       oa.total AS cobrado_organizaciones, oa.n AS organizaciones,
       CASE WHEN oa.total <> 0 THEN CAST(oa.top AS DOUBLE) / CAST(oa.total AS DOUBLE) END
         AS cuota_top_organizaciones,
       CASE WHEN oa.total <> 0 THEN oa.sq / (CAST(oa.total AS DOUBLE) * CAST(oa.total AS DOUBLE))
         END AS hhi_organizaciones,
       ma.total AS cobrado_socios, ma.n AS socios,
       CASE WHEN ma.total <> 0 THEN CAST(ma.top AS DOUBLE) / CAST(ma.total AS DOUBLE) END
         AS cuota_top_socios,
       CASE WHEN ma.total <> 0 THEN ma.sq / (CAST(ma.total AS DOUBLE) * CAST(ma.total AS DOUBLE))
         END AS hhi_socios
FROM oa FULL JOIN ma ON oa.anio = ma.anio AND oa.trimestre = ma.trimestre
