-- Subscriptions whose stated status disagrees with their dates, or with impossible dates.
WITH s AS (SELECT DISTINCT subscription_id, estado, fecha_inicio, fecha_fin FROM subscriptions),
k AS (
  SELECT *, lower(trim(estado)) AS e FROM s
)
SELECT subscription_id, estado, fecha_inicio, fecha_fin, 'fin_antes_inicio' AS conflicto
FROM k WHERE fecha_fin < fecha_inicio
UNION ALL
SELECT subscription_id, estado, fecha_inicio, fecha_fin, 'activa_con_fin'
FROM k WHERE e = 'activa' AND fecha_fin <= DATE '2025-12-31'
UNION ALL
SELECT subscription_id, estado, fecha_inicio, fecha_fin, 'cancelada_sin_fin'
FROM k WHERE e = 'cancelada' AND fecha_fin IS NULL
UNION ALL
SELECT subscription_id, estado, fecha_inicio, fecha_fin, 'sin_inicio'
FROM k WHERE fecha_inicio IS NULL
