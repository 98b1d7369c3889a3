-- uses: clean_facts
-- Fact keys held by more than one row.
SELECT
    quarter, filing_id, financial_tag, taxonomy_version, report_date, quarters, unit,
    count(*) AS copies,
    count(DISTINCT (segment, co_registrant, reported_value, footnote)) AS distinct_rows,
    count(DISTINCT reported_value) FILTER (concat(segment, co_registrant) = '') AS whole_company_values
FROM clean_facts
GROUP BY ALL
HAVING count(*) > 1
