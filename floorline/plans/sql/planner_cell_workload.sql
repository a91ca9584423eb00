-- Lines, orders, planned and outstanding units per work cell and order status.
SELECT CELULA, SITUACAO_ORDEM, count(*) AS lines, count(DISTINCT NUMERO) AS orders,
       sum(QUANTIDADE) AS planned, sum(SALDO) AS balance
FROM erp_order_lines GROUP BY CELULA, SITUACAO_ORDEM
