-- Change-feed pages flattened to one row per delivered item revision.
SELECT page_id, fetched_at, v.id AS item_id,
       list_filter(v.fields, lambda f: upper(f.name) = 'ID')[1].value AS ID,
       list_filter(v.fields, lambda f: upper(f.name) = 'ORDEMPRODUCAO')[1].value AS OrdemProducao,
       list_filter(v.fields, lambda f: upper(f.name) = 'DATA')[1].value AS Data,
       list_filter(v.fields, lambda f: upper(f.name) = 'HORA')[1].value AS Hora,
       list_filter(v.fields, lambda f: upper(f.name) = 'DATASAIDA')[1].value AS DataSaida,
       list_filter(v.fields, lambda f: upper(f.name) = 'HORASAIDA')[1].value AS HoraSaida,
       list_filter(v.fields, lambda f: upper(f.name) = 'QUANTIDADE')[1].value AS Quantidade,
       list_filter(v.fields, lambda f: upper(f.name) = 'TIPOMOVIMENTO')[1].value AS TipoMovimento,
       list_filter(v.fields, lambda f: upper(f.name) = 'TIPOSAIDA')[1].value AS TipoSaida,
       list_filter(v.fields, lambda f: upper(f.name) = 'CELULA')[1].value AS Celula,
       list_filter(v.fields, lambda f: upper(f.name) = 'MODIFIED')[1].value AS Modified,
       list_filter(v.fields, lambda f: upper(f.name) = 'CREATED')[1].value AS Created
FROM (SELECT page_id, fetched_at, unnest(value) AS v FROM entry_pages) pages
