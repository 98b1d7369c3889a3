-- uses: distress_features, eligible_companies
-- The training ratios of eligible companies in long form.
SELECT feature, amount
FROM (
    SELECT distress_features.*
    FROM distress_features JOIN kpi_history USING (filing_id) JOIN eligible_companies USING (company_name)
) UNPIVOT (amount FOR feature IN (COLUMNS(* EXCLUDE filing_id)))
