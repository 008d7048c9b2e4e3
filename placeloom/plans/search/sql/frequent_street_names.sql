SELECT country_code, addr_street, count(*) AS n_estimate, CAST(sum(count(*)) OVER (PARTITION BY country_code) AS BIGINT) AS n_total
FROM imp_buildings
WHERE addr_street != ''
GROUP BY country_code, addr_street
QUALIFY 100 * n_estimate >= n_total
