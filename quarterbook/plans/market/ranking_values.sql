-- uses: quarter_snapshot
-- The non-null values of the ranking metrics in long form.
SELECT company_name, quarter_label, metric, amount
FROM quarter_snapshot UNPIVOT (amount FOR metric IN (
    revenue, gross_margin_pct, net_margin_pct, ebitda_margin_pct, roa_pct, ocf, fcf, debt_to_equity
))
