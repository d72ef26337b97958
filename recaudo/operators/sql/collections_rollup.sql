-- Collections by month with quarter, year and grand subtotals.
SELECT CASE WHEN grouping(mes) = 0 THEN 'mes' WHEN grouping(trimestre) = 0 THEN 'trimestre'
            WHEN grouping(anio) = 0 THEN 'anio' ELSE 'total' END AS nivel,
       anio, trimestre, mes,
       CAST(sum(monto_intentado) AS DECIMAL(24,2)) AS intentado,
       CAST(sum(monto_pagado) AS DECIMAL(24,2)) AS pagado, count(*) AS filas
FROM (SELECT CAST(year(fecha_pago) AS INTEGER) AS anio,
             CAST(quarter(fecha_pago) AS INTEGER) AS trimestre,
             CAST(month(fecha_pago) AS INTEGER) AS mes, monto_intentado, monto_pagado
      FROM payments WHERE fecha_pago IS NOT NULL) d
GROUP BY ROLLUP (anio, trimestre, mes)
