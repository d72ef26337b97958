-- Share of each start-quarter cohort paying successfully in each later quarter.
WITH starts AS (
  SELECT subscription_id, min(fecha_inicio) AS inicio FROM subscriptions
  WHERE fecha_inicio IS NOT NULL GROUP BY subscription_id
), c AS (
  SELECT subscription_id, year(inicio) * 4 + quarter(inicio) AS cq FROM starts
), last AS (
  SELECT max(year(fecha_pago) * 4 + quarter(fecha_pago)) AS lq FROM payments
  WHERE fecha_pago IS NOT NULL
), sizes AS (SELECT cq, count(*) AS tamano FROM c GROUP BY cq),
grid AS (
  SELECT s.cq, s.tamano, CAST(d AS BIGINT) AS desfase
  FROM sizes s, last, range(0, greatest(last.lq - s.cq, -1) + 1) t(d)
), active AS (
  SELECT DISTINCT subscription_id, year(fecha_pago) * 4 + quarter(fecha_pago) AS pq
  FROM payments WHERE estado_pago = 'OK' AND fecha_pago IS NOT NULL
), hits AS (
  SELECT c.cq, a.pq - c.cq AS desfase, count(DISTINCT c.subscription_id) AS activas
  FROM c JOIN active a ON a.subscription_id = c.subscription_id AND a.pq >= c.cq
  GROUP BY 1, 2
)
SELECT CAST((g.cq - 1) // 4 AS INTEGER) AS cohorte_anio,
       CAST((g.cq - 1) % 4 + 1 AS INTEGER) AS cohorte_trimestre,
       CAST(g.desfase AS INTEGER) AS desfase, g.tamano,
       coalesce(h.activas, 0) AS activas,
       CAST(coalesce(h.activas, 0) AS DOUBLE) / g.tamano AS tasa
FROM grid g LEFT JOIN hits h ON h.cq = g.cq AND h.desfase = g.desfase
