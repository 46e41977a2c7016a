-- Returns to hospital within 30 days of leaving after the infusion.
-- uses: coded_recipients care_episodes
WITH patients AS (
    SELECT care_site_id,
           e.episode_end IS NOT NULL AND (death_datetime::DATE <= e.episode_end::DATE) IS NOT TRUE AS discharged,
           next.episode_start::DATE - e.episode_end::DATE <= 30 AS returned
    FROM coded_recipients r
    LEFT JOIN care_episodes e
      ON e.person_id = r.person_id AND infusion_datetime::DATE BETWEEN e.episode_start::DATE AND e.episode_end::DATE
    LEFT JOIN care_episodes next ON next.person_id = r.person_id AND next.episode_index = e.episode_index + 1
)
SELECT care_site_id, count(*) AS n_recipients, count(*) FILTER (discharged) AS n_discharged,
       count(*) FILTER (discharged AND returned) AS n_readmitted, n_readmitted / nullif(n_discharged, 0) AS readmission_rate
FROM patients GROUP BY care_site_id
