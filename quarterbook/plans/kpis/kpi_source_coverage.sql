-- uses: filing_kpis_derived, best_facts, tag_map
-- Where each quarter's KPI values come from.
SELECT
    quarter, kpi,
    count(*) AS filing_count,
    count(*) FILTER (source = 'dictionary') AS from_dictionary,
    count(*) FILTER (source = 'plabel') AS from_plabel,
    count(*) FILTER (source = 'tlabel') AS from_tlabel,
    count(*) FILTER (source = 'tag') AS from_tag,
    count(*) FILTER (source IS NULL AND amount IS NOT NULL) AS derived,
    count(*) FILTER (amount IS NULL) AS missing
FROM (
    FROM (
        SELECT * EXCLUDE (company_id, company_name, fiscal_year, fiscal_period, form_type, report_period)
        FROM filing_kpis_derived
    ) UNPIVOT INCLUDE NULLS (amount FOR kpi IN (COLUMNS(* EXCLUDE (quarter, filing_id))))
)
LEFT JOIN (
    SELECT quarter, filing_id, kpi, source
    FROM best_facts JOIN tag_map USING (quarter, financial_tag, kpi)
    WHERE reported_value IS NOT NULL
) USING (quarter, filing_id, kpi)
GROUP BY ALL
