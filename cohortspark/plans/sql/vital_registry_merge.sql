-- The current status of every registry id.
SELECT ben_idt_ano, first(ben_dcd_dte ORDER BY ben_dte_maj DESC NULLS LAST, ben_dcd_dte NULLS LAST) AS ben_dcd_dte,
       max(ben_dte_maj) AS ben_dte_maj,
       CASE count(*) FILTER (ben_dte_maj >= DATE '2024-01-01')
            WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action
FROM vital WHERE ben_idt_ano IS NOT NULL GROUP BY ben_idt_ano
