-- uses: clean_presentation, clean_taxonomy, discover_quarters, unique_filings, current_period_facts
-- Each printed line with its standard label and its value for the filing's period.
SELECT DISTINCT
    quarter, filing_id, company_name, report_period, report_number, line_number, statement_type,
    financial_tag, taxonomy_version, presentation_label, standard_label, quarters, unit, reported_value
FROM clean_presentation
JOIN unique_filings USING (quarter, filing_id)
LEFT JOIN (
    SELECT quarter, financial_tag, taxonomy_version, min(label) AS standard_label FROM clean_taxonomy GROUP BY ALL
) USING (quarter, financial_tag, taxonomy_version)
LEFT JOIN (
    SELECT quarter, filing_id, financial_tag, taxonomy_version, quarters, unit, reported_value
    FROM current_period_facts
    QUALIFY row_number() OVER (
        PARTITION BY quarter, filing_id, financial_tag, taxonomy_version
        ORDER BY
            coalesce(quarters = 0 OR quarters = CASE form_type WHEN '10-K' THEN 4 ELSE 1 END, false) DESC,
            coalesce(unit = 'USD', false) DESC, quarters, reported_value DESC, unit
    ) = 1
) USING (quarter, filing_id, financial_tag, taxonomy_version)
WHERE quarter IN (SELECT quarter FROM discover_quarters WHERE status = 'ready')
