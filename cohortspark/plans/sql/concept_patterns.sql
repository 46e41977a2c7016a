-- The pattern of each concept, and a part of it that every match contains.
-- uses: product_patterns
SELECT label, keyword, '(?:' || keyword || ')' || coalesce(gap || product, '') AS pattern
FROM (VALUES
    ('hospitalisation', 'hospit', '.*(?:\n.*)?\n?.*'),
    ('injection', 'inject|administr|infusion|j0', '.*'),
    ('cancer', 'lymphome|ldgcb|dlbcl|lcm|mcl|myelome|leucemie|[[:space:]]lal[[:space:]]', NULL),
    ('apherese', 'apherese', NULL),
    ('lymphodepletion', 'lymphodepletion|conditionnement|fludarabine|endoxan|cyclophosphamide', NULL),
    ('bridge', 'bridg', NULL),
    ('bilan', 'suivi|bilan|dosage|expansion|persistance|absence|phenotypage|population|detection|recherche', '.*')
) AS concepts(label, keyword, gap)
JOIN product_patterns ON true
