-- uses: current_period_facts, clean_presentation, clean_taxonomy
-- Every rule that each quarter's tags meet.
SELECT DISTINCT quarter, financial_tag, rule_no, applies_to, kpi
FROM (
    SELECT quarter, financial_tag, 'plabel' AS applies_to, statement_type, presentation_label AS wording
    FROM clean_presentation
    UNION
    SELECT quarter, financial_tag, 'tlabel', NULL, label FROM clean_taxonomy
    UNION
    SELECT quarter, financial_tag, 'tag', NULL, financial_tag FROM current_period_facts
)
JOIN kpi_rules USING (applies_to)
SEMI JOIN current_period_facts USING (quarter, financial_tag)
WHERE (applies_to != 'plabel' OR statement_type = stmt)
    AND regexp_matches(wording, pattern, 'i')
    AND (unless_pattern IS NULL OR NOT regexp_matches(wording, unless_pattern, 'i'))
