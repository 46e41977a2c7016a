-- Identifiers grouped by everything that they can reach.
WITH RECURSIVE holders AS (
    FROM (SELECT ben_idt_ano AS identifier, ben_nir_psa AS partner, ben_dcd_dte FROM vital
          UNION SELECT ben_nir_psa, ben_idt_ano, ben_dcd_dte FROM vital)
    WHERE identifier <> ''
), reach AS (
    SELECT identifier, identifier AS reached FROM holders
    UNION
    SELECT r.identifier, partner FROM reach r JOIN holders h ON h.identifier = reached WHERE partner <> ''
)
SELECT r.identifier, min(reached) AS group_id, count(DISTINCT reached) AS group_size, min(ben_dcd_dte) AS death_date
FROM reach r JOIN holders h ON h.identifier = reached GROUP BY r.identifier
