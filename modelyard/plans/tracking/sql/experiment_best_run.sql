-- Each live experiment's finished run with the lowest validation loss.
WITH scored AS (
    SELECT DISTINCT *, [m.value FOR m IN data.metrics IF m.key = 'val_loss'][-1] AS val_loss
    FROM experiment_runs WHERE info.status = 'FINISHED'
)
SELECT name AS experiment_name, count(*) OVER (PARTITION BY experiment_id) AS candidates, run_id, info.run_name, val_loss,
       lead(val_loss) OVER ranking - val_loss AS margin,
       coalesce([[p FOR p IN data.params IF p.key = k][-1]
                 FOR k IN list_sort(list_distinct([q.key FOR q IN data.params]))], []) AS params
FROM scored JOIN experiments USING (experiment_id)
WHERE isfinite(val_loss) AND lifecycle_stage <> 'deleted'
WINDOW ranking AS (PARTITION BY experiment_id ORDER BY val_loss, run_id)
QUALIFY row_number() OVER ranking = 1
