-- One row per order with product, line, group, planned quantity and issue date.
SELECT NUMERO AS order_id, CODIGO AS product_code, REFERENCIA AS product_ref,
       LINHA AS product_line, GRUPO AS product_group, QUANTIDADE AS planned_quantity,
       CAST(try_strptime(DATA_EMISSAO, '%d/%m/%Y') AS DATE) AS issued_on
FROM latest_order_rows
