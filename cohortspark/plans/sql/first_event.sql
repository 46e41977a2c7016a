-- The earlier of death and palliative care.
WITH present AS (
    SELECT *, CASE WHEN isfinite(fail_death_dtsort) THEN nullif(fail_death_dtsort, 0) END AS death,
           CASE WHEN isfinite(fail_soin_palliatif_dtsort) THEN nullif(fail_soin_palliatif_dtsort, 0) END AS palliative,
           least(death, palliative) AS earliest
    FROM outcomes
)
SELECT person_id, lib_hop, coalesce(earliest, 0) AS first_event_time,
       CASE earliest WHEN death THEN 'fail_death_dtsort' WHEN palliative THEN 'fail_soin_palliatif_dtsort' ELSE '0' END
           AS first_event_name,
       coalesce(earliest, CASE WHEN isfinite(followup) THEN followup END) AS "time", earliest IS NOT NULL AS event
FROM present
