-- uses: consolidate_kpis
-- The history and the new rows together, the better row of each key surviving.
SELECT * EXCLUDE (is_new, kpi_count, form_rank), CASE
    WHEN NOT bool_or(is_new) OVER same_key THEN 'untouched'
    WHEN bool_and(is_new) OVER same_key THEN 'inserted'
    WHEN is_new THEN 'replaced'
    ELSE 'kept'
END AS action
FROM (
    SELECT
        *,
        list_count([
            revenue, cost_of_revenue, gross_profit, operating_income, depreciation_amortization, income_before_tax,
            net_income, total_assets, total_liabilities, equity, receivables, payables, inventory,
            operating_cash_flow, investing_cash_flow, financing_cash_flow, capex, ebitda
        ])::INTEGER AS kpi_count,
        CASE
            WHEN upper(form_type) LIKE '%10-K%' OR upper(form_type) LIKE '%20-F%' THEN 0
            WHEN upper(form_type) LIKE '%10-Q%' THEN 1
            WHEN upper(form_type) LIKE '%6-K%' THEN 2
            WHEN upper(form_type) LIKE '%8-K%' THEN 4
            ELSE 3
        END AS form_rank
    FROM (SELECT *, false AS is_new FROM kpi_history UNION ALL BY NAME SELECT *, true AS is_new FROM consolidate_kpis)
)
WINDOW same_key AS (PARTITION BY company_name, report_period)
QUALIFY row_number() OVER (same_key ORDER BY kpi_count DESC, form_rank, filing_id DESC, is_new) = 1
