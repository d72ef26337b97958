-- Each donation with the set of tax ids and the set of organizations that it leads to.
WITH plain AS (
    SELECT socio_id, replace(replace(replace(trim(rut), '.', ''), '-', ''), 'k', 'K') AS r FROM socios
), checked AS (
    SELECT socio_id, r[:-2] || '-' || r[-1] AS rut, r[-1] AS digito,
           11 - list_sum([CAST(r[len(r) - i] AS INT) * (2 + (i - 1) % 6) FOR i IN range(1, len(r))]) % 11 AS resto
    FROM plain WHERE regexp_full_match(r, '[0-9]{7,8}[0-9K]')
), valid AS (
    SELECT socio_id, rut FROM checked WHERE digito = CASE resto WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE resto::VARCHAR END
), given AS (
    SELECT * FROM payments WHERE estado_pago = 'OK' AND fecha_pago IS NOT NULL
), worth AS (
    SELECT payment_id, year(min(fecha_pago))::INT AS anio, coalesce(max(monto_pagado), 0) AS donado FROM given GROUP BY payment_id
), reached AS (
    SELECT g.payment_id, count(DISTINCT v.rut) = 1 AND count(DISTINCT o.organizacion_id) = 1 AS cierto,
           max(v.rut) AS un_rut, max(o.organizacion_id) AS una_org
    FROM given g LEFT JOIN subscriptions s USING (subscription_id) LEFT JOIN valid v USING (socio_id)
    LEFT JOIN organizaciones o ON o.organizacion_id = s.organizacion_id GROUP BY g.payment_id
), owned AS (
    SELECT w.*, CASE WHEN cierto THEN un_rut END AS rut, CASE WHEN cierto THEN una_org END AS organizacion_id
    FROM worth w JOIN reached USING (payment_id)
)
SELECT rut, organizacion_id, anio, (SELECT nombre_org FROM organizaciones o WHERE o.organizacion_id = w.organizacion_id) AS nombre_org,
       count(*) AS donaciones, sum(donado) AS donado
FROM owned w GROUP BY rut, organizacion_id, anio
