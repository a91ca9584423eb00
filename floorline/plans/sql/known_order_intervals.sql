-- Work intervals whose order number exists in the order dimension.
SELECT * FROM work_intervals WHERE order_id IN (SELECT order_id FROM order_dimension)
