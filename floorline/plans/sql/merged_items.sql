-- Snapshot items upserted with the feed revisions; one winning revision per item ID.
SELECT ID, OrdemProducao, Data, Hora, DataSaida, HoraSaida, Quantidade, TipoMovimento,
       TipoSaida, Celula, Modified, Created
FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY
        try_strptime(Modified, '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST,
        (DataSaida IS NOT NULL) DESC,
        ID DESC NULLS LAST, OrdemProducao DESC NULLS LAST, Data DESC NULLS LAST,
        Hora DESC NULLS LAST, DataSaida DESC NULLS LAST, HoraSaida DESC NULLS LAST,
        Quantidade DESC NULLS LAST, TipoMovimento DESC NULLS LAST, TipoSaida DESC NULLS LAST,
        Celula DESC NULLS LAST, Modified DESC NULLS LAST, Created DESC NULLS LAST) AS rn
    FROM (
        SELECT * FROM snapshot_items
        UNION ALL
        SELECT coalesce(ID, item_id) AS ID, OrdemProducao, Data, Hora, DataSaida, HoraSaida,
               Quantidade, TipoMovimento, TipoSaida, Celula, Modified, Created
        FROM page_revisions
    ) candidates
) ranked
WHERE rn = 1
