-- The landed order table: eligible lines joined to catalogue rows on the product code.
SELECT l.NUMERO, l.CODIGO, c.REFERENCIA, c.LINHA, c.GRUPO, l.QUANTIDADE, l.SALDO,
       l.DATA_EMISSAO, l.DATA_ENTREGA
FROM erp_order_lines l
JOIN product_catalog c ON l.CODIGO = c.CODIGO
