-- uses: current_period_facts, tag_rule_matches
-- Each quarter's tags with their KPI, by the first source that knows them.
SELECT quarter, financial_tag, kpi, priority, source
FROM (
    SELECT DISTINCT quarter, financial_tag, kpi, priority, 'dictionary' AS source, 0 AS rule_no
    FROM current_period_facts JOIN kpi_tags USING (financial_tag)
    UNION ALL
    SELECT
        quarter, financial_tag, kpi,
        CASE applies_to WHEN 'plabel' THEN 90 WHEN 'tlabel' THEN 95 ELSE 99 END, applies_to, rule_no
    FROM tag_rule_matches
)
QUALIFY row_number() OVER (PARTITION BY quarter, financial_tag ORDER BY source != 'dictionary', priority, rule_no) = 1
