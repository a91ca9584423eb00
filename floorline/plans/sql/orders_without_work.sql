-- Orders of the dimension without any work interval.
SELECT order_id, product_code, planned_quantity, issued_on FROM order_dimension
WHERE order_id NOT IN (SELECT order_id FROM known_order_intervals)
