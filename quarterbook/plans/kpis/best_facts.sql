-- uses: current_period_facts, tag_map
-- The fact that supplies each KPI of each filing.
SELECT quarter, filing_id, kpi, financial_tag, priority, span_score, quarters, unit, reported_value
FROM (
    SELECT
        *,
        kpi IN ('total_assets', 'total_liabilities', 'equity', 'receivables', 'payables', 'inventory') AS is_stock,
        IF(is_stock OR quarters = IF(form_type = '10-K', 4, 1), 0, 1) AS span_score
    FROM current_period_facts JOIN tag_map USING (quarter, financial_tag)
)
WHERE IF(is_stock, quarters = 0, quarters > 0)
QUALIFY row_number() OVER (
    PARTITION BY quarter, filing_id, kpi
    ORDER BY span_score, priority, unit IS DISTINCT FROM 'USD', quarters, financial_tag, taxonomy_version,
        reported_value DESC, unit
) = 1
