-- One extract row per order number: latest issue date, then the smallest tie-breakers.
SELECT CAST(NUMERO AS VARCHAR) AS NUMERO, CODIGO, REFERENCIA, LINHA, GRUPO, QUANTIDADE, SALDO,
       DATA_EMISSAO, DATA_ENTREGA
FROM (
    SELECT *, row_number() OVER (PARTITION BY NUMERO ORDER BY
        try_strptime(DATA_EMISSAO, '%d/%m/%Y') DESC NULLS LAST,
        CODIGO ASC NULLS LAST, REFERENCIA ASC NULLS LAST, LINHA ASC NULLS LAST,
        GRUPO ASC NULLS LAST, QUANTIDADE ASC NULLS LAST, SALDO ASC NULLS LAST,
        DATA_ENTREGA ASC NULLS LAST) AS rn
    FROM erp_orders_load
) ranked
WHERE rn = 1
