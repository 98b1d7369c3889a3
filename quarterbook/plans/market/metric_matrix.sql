-- uses: market_overview, quarter_snapshot, company_directory
-- The latest quarter's leaders as formatted cells.
WITH leaders AS (
    SELECT * RENAME (metric AS rank_metric)
    FROM market_overview
    WHERE quarter_label = (SELECT max(quarter_label) FROM quarter_snapshot)
), cells AS (
    SELECT rank_metric, board, position, metric, company_name, value
    FROM leaders JOIN (
        FROM quarter_snapshot
        UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (company_name, quarter_label, period_count))))
    ) USING (company_name, quarter_label)
    UNION ALL
    SELECT rank_metric, board, position, 'delta', company_name, score FROM leaders WHERE board = 'rising'
)
SELECT
    rank_metric, board, cells.position, metric, company_name, short_name, value,
    coalesce(CASE WHEN value < 0 THEN '-' WHEN value > 0 AND metric = 'delta' THEN '+' ELSE '' END || CASE
        WHEN metric = 'delta' THEN printf('%.2f', abs(value)) || IF(rank_metric = 'debt_to_equity', 'x', '%')
        WHEN metric = 'debt_to_equity' THEN printf('%.2fx', abs(value))
        WHEN suffix(metric, '_pct') THEN printf('%.1f%%', abs(value))
        WHEN abs(value) >= 1e9 THEN printf('$%.2fB', abs(value) / 1e9)
        WHEN abs(value) >= 1e6 THEN printf('$%.1fM', abs(value) / 1e6)
        WHEN abs(value) >= 1e3 THEN printf('$%.0fK', round_even(abs(value) / 1e3, 0))
        ELSE printf('$%.0f', round_even(abs(value), 0))
    END, 'N/A') AS display,
    CASE
        WHEN value IS NULL OR metric IN ('revenue', 'total_assets', 'total_liabilities', 'equity') THEN 'neutral'
        WHEN metric = 'debt_to_equity'
            THEN CASE WHEN value < 0.5 THEN 'good' WHEN value > 2 THEN 'bad' ELSE 'neutral' END
        WHEN value = 0 THEN 'neutral'
        WHEN (value < 0) = (metric = 'delta' AND rank_metric = 'debt_to_equity') THEN 'good'
        ELSE 'bad'
    END AS tone
FROM cells JOIN company_directory USING (company_name)
