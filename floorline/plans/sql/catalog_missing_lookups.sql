-- Active products whose tax class, brand or group code is missing or unmatched.
SELECT Codigo, missing_tax, missing_brand, missing_group FROM (
    SELECT p.Codigo,
           NOT EXISTS (SELECT 1 FROM class_fiscal t WHERE t.Codigo = p.Classificacao_Fiscal) AS missing_tax,
           NOT EXISTS (SELECT 1 FROM marcas b WHERE b.codigo = p.Marca) AS missing_brand,
           NOT EXISTS (SELECT 1 FROM grupos g WHERE g.Codigo = p.Grupo) AS missing_group
    FROM produtos p WHERE p.AXEntrada = 3 AND p.Situacao = 0
) flags
WHERE missing_tax OR missing_brand OR missing_group
