-- uses: clean_facts, unique_filings
-- Whole-company facts of each filing's own period.
SELECT
    quarter, filing_id, company_name, form_type, report_period,
    financial_tag, taxonomy_version, quarters, unit, reported_value
FROM clean_facts JOIN unique_filings USING (quarter, filing_id)
WHERE regexp_full_match(quarter, '[0-9]{4}[qQ][0-9]')
    AND concat(segment, co_registrant) = ''
    AND report_date = report_period
