-- uses: clean_filings
-- Pairs of id and name, grouped by the smallest id that can be reached from them.
WITH RECURSIVE pairs AS (
    SELECT company_id, company_name FROM clean_filings WHERE company_name != ''
    UNION
    SELECT company_id, company_name FROM kpi_history WHERE company_name != ''
), reachable (company_id, other_id) AS (
    SELECT company_id, company_id FROM pairs
    UNION
    SELECT reachable.company_id, far.company_id
    FROM reachable
    JOIN pairs near ON near.company_id = reachable.other_id
    JOIN pairs far ON far.company_name = near.company_name
)
SELECT
    company_id, company_name, group_id,
    count(DISTINCT company_id) OVER (PARTITION BY group_id) AS id_count,
    count(DISTINCT company_name) OVER (PARTITION BY group_id) AS name_count
FROM pairs JOIN (SELECT company_id, min(other_id) AS group_id FROM reachable GROUP BY company_id) USING (company_id)
