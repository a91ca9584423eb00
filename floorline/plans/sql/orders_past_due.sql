-- Orders due before today that still have a positive balance.
SELECT NUMERO AS order_id, CODIGO AS product_code,
       CAST(try_strptime(DATA_ENTREGA, '%d/%m/%Y') AS DATE) AS due_on, SALDO AS balance,
       CAST(date_diff('day', CAST(try_strptime(DATA_ENTREGA, '%d/%m/%Y') AS DATE), (SELECT d FROM as_of)) AS INTEGER) AS days_late
FROM latest_order_rows
WHERE CAST(try_strptime(DATA_ENTREGA, '%d/%m/%Y') AS DATE) < (SELECT d FROM as_of) AND SALDO > 0
