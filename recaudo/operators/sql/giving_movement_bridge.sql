-- Every member's giving in every quarter of the calendar, each compared with the quarter before.
WITH given AS (
    SELECT s.organizacion_id, s.socio_id, year(p.fecha_pago) * 4 + quarter(p.fecha_pago) AS q, sum(p.monto_pagado) AS dado
    FROM (SELECT DISTINCT * FROM payments WHERE estado_pago = 'OK' AND fecha_pago IS NOT NULL) p
    JOIN (SELECT DISTINCT subscription_id, socio_id, organizacion_id FROM subscriptions
          WHERE socio_id IS NOT NULL AND organizacion_id IS NOT NULL) s USING (subscription_id)
    GROUP BY ALL HAVING sum(p.monto_pagado) > 0
), grid AS (
    SELECT m.organizacion_id, m.socio_id, m.primera, c.q,
           coalesce((SELECT dado FROM given g WHERE (g.organizacion_id, g.socio_id, g.q) = (m.organizacion_id, m.socio_id, c.q - 1)), 0) AS antes,
           coalesce((SELECT dado FROM given g WHERE (g.organizacion_id, g.socio_id, g.q) = (m.organizacion_id, m.socio_id, c.q)), 0) AS ahora
    FROM (SELECT organizacion_id, socio_id, min(q) AS primera FROM given GROUP BY ALL) m
    JOIN (SELECT organizacion_id, unnest(generate_series(min(q), 2025 * 4 + 4)) AS q FROM given GROUP BY organizacion_id) c
      USING (organizacion_id)
)
SELECT organizacion_id, ((q - 1) // 4)::INT AS anio, ((q - 1) % 4 + 1)::INT AS trimestre, sum(antes) AS apertura,
       sum(CASE WHEN q = primera THEN ahora ELSE 0 END) AS nuevo,
       sum(CASE WHEN q > primera AND antes = 0 THEN ahora ELSE 0 END) AS recuperado,
       sum(CASE WHEN antes > 0 AND ahora > antes THEN ahora - antes ELSE 0 END) AS aumento,
       sum(CASE WHEN ahora > 0 AND ahora < antes THEN ahora - antes ELSE 0 END) AS disminucion,
       sum(CASE WHEN ahora = 0 THEN -antes ELSE 0 END) AS perdido, sum(ahora) AS cierre
FROM grid GROUP BY organizacion_id, q
