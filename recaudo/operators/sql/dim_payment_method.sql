-- Payment methods.
SELECT metodopago_id AS metodopago_id_origen, tipo_metodo, entidad_bancaria, categoria
FROM metodos_pago
