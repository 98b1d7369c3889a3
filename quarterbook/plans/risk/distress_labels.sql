-- The solvency score and the rule's label.
SELECT
    filing_id,
    1.2 * coalesce((coalesce(receivables, 0) + coalesce(inventory, 0) - coalesce(payables, 0)) / assets, 0)
        + 1.4 * coalesce(equity / assets, 0)
        + 3.3 * coalesce(operating_income / assets, 0)
        + 0.6 * coalesce(equity / nullif(total_liabilities, 0), 0)
        + 0.999 * coalesce(revenue / assets, 0) AS z_score,
    CASE
        WHEN z_score < 1.8 OR equity <= 0 OR (net_income < 0 AND operating_cash_flow < 0) THEN 2
        WHEN z_score <= 3 THEN 1
        ELSE 0
    END AS risk_label
FROM (SELECT *, nullif(total_assets, 0) AS assets FROM kpi_history)
