-- Typed fields of {items}: cleaned order number, quantity, start and end.
SELECT *, epoch(ended_at) - epoch(started_at) AS elapsed_seconds
FROM (
    SELECT
        replace(replace(replace(OrdemProducao, 'O', ''), '#1#1', ''), '#1#2', '') AS order_id,
        CASE WHEN regexp_matches(Quantidade, '^\s*-?[0-9]+(\.[0-9]+)?\s*$')
             THEN CAST(regexp_replace(Quantidade, '\s', '', 'g') AS DOUBLE) END AS quantity,
        CASE WHEN regexp_matches(Data || ' ' || Hora,
                 '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
             THEN try_strptime(Data || ' ' || Hora, '%d/%m/%Y %H:%M:%S') END AS started_at,
        CASE WHEN regexp_matches(DataSaida || ' ' || HoraSaida,
                 '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
             THEN try_strptime(DataSaida || ' ' || HoraSaida, '%d/%m/%Y %H:%M:%S') END AS ended_at,
        TRY_CAST(ID AS BIGINT) AS item_id,
        try_strptime(Modified, '%Y-%m-%dT%H:%M:%SZ') AS modified,
        Created AS created,
        OrdemProducao, Data, Hora, DataSaida, HoraSaida, Quantidade, Celula
    FROM {items}
) typed
