-- Snapshot items the cleaning drops, with the first reason that applies.
SELECT item_id, order_id,
       CASE WHEN elapsed_seconds IS NULL THEN 'no_duration'
            WHEN elapsed_seconds > 86400 THEN 'over_24h'
            WHEN quantity > 10000 THEN 'quantity_over_limit'
            WHEN length(order_id) > 7 THEN 'order_id_too_long' END AS reason,
       OrdemProducao, Data, Hora, DataSaida, HoraSaida, Quantidade
FROM snapshot_parsed
WHERE NOT coalesce((elapsed_seconds IS NOT NULL AND elapsed_seconds <= 86400
                    AND (quantity IS NULL OR quantity <= 10000)
                    AND (order_id IS NULL OR length(order_id) <= 7)), false)
  AND NOT (quantity IS NULL AND ended_at IS NULL)
