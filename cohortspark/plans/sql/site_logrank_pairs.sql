-- The log-rank test of every two hospitals. The tail is the normal density summed by Simpson's rule.
-- uses: site_subjects
WITH sites AS (
    SELECT DISTINCT lib_hop FROM site_subjects
), times AS (
    SELECT one.lib_hop AS site_a, other.lib_hop AS site_b, count(*) FILTER (event) AS d,
           count(*) FILTER (event AND s.lib_hop = one.lib_hop) AS d_a, sum(count(*)) OVER later AS n,
           sum(count(*) FILTER (s.lib_hop = one.lib_hop)) OVER later AS a
    FROM sites one JOIN sites other ON one.lib_hop < other.lib_hop
    JOIN site_subjects s ON s.lib_hop IN (one.lib_hop, other.lib_hop)
    GROUP BY one.lib_hop, other.lib_hop, "time"
    WINDOW later AS (PARTITION BY one.lib_hop, other.lib_hop ORDER BY "time" DESC)
), tests AS (
    SELECT site_a, site_b, sum(d_a)::BIGINT AS observed_a, sum(d - d_a)::BIGINT AS observed_b, sum(d * a / n) AS expected_a,
           sum(CASE WHEN n = 1 THEN 0 ELSE d * (a / n) * (1 - a / n) * (n - d) / (n - 1) END) AS variance,
           (observed_a - expected_a) ^ 2 / nullif(variance, 0) AS chi_square
    FROM times GROUP BY site_a, site_b
), tails AS (
    SELECT *, sqrt(2 / pi()) / 3000 * list_sum(list_transform(range(10001), lambda i:
               if(i IN (0, 10000), 1, 2 + 2 * (i % 2)) * exp(-pow(sqrt(chi_square) + i / 1000, 2) / 2))) AS tail
    FROM tests
)
SELECT * EXCLUDE tail, if(tail < 1e-12, 0, tail) AS p_value FROM tails
