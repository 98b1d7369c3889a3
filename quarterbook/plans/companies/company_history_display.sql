-- uses: company_history_export
-- The statement history as text.
SELECT
    company_name, report_period, fiscal_label,
    coalesce(max(shown) FILTER (figure = 'revenue'), 'N/A') AS revenue,
    coalesce(max(shown) FILTER (figure = 'gross_margin_pct'), 'N/A') AS gross_margin_pct,
    coalesce(max(shown) FILTER (figure = 'ebitda_margin_pct'), 'N/A') AS ebitda_margin_pct,
    coalesce(max(shown) FILTER (figure = 'net_margin_pct'), 'N/A') AS net_margin_pct,
    coalesce(max(shown) FILTER (figure = 'total_assets'), 'N/A') AS total_assets,
    coalesce(max(shown) FILTER (figure = 'total_liabilities'), 'N/A') AS total_liabilities,
    coalesce(max(shown) FILTER (figure = 'equity'), 'N/A') AS equity,
    coalesce(max(shown) FILTER (figure = 'debt_to_equity'), 'N/A') AS debt_to_equity,
    coalesce(max(shown) FILTER (figure = 'operating_cash_flow'), 'N/A') AS operating_cash_flow,
    coalesce(max(shown) FILTER (figure = 'fcf_or_zero'), 'N/A') AS fcf_or_zero,
    coalesce(max(shown) FILTER (figure = 'fcf_conversion_pct'), 'N/A') AS fcf_conversion_pct
FROM (
    SELECT *, IF(amount < 0, '-', '') || CASE
        WHEN suffix(figure, '_pct') THEN printf('%.1f%%', abs(amount))
        WHEN figure = 'debt_to_equity' THEN printf('%.2fx', abs(amount))
        WHEN abs(amount) >= 1e9 THEN printf('$%.2f B', abs(amount) / 1e9)
        WHEN abs(amount) >= 1e6 THEN printf('$%.2f M', abs(amount) / 1e6)
        ELSE format('${:,}', round_even(abs(amount), 0)::BIGINT)
    END AS shown
    FROM company_history_export
    UNPIVOT (amount FOR figure IN (COLUMNS(* EXCLUDE (company_name, report_period, fiscal_label))))
)
GROUP BY ALL
