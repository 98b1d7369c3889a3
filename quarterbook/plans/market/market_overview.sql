-- uses: market_movers, market_stability, ranking_values
-- The top ten of each board.
SELECT
    quarter_label, metric, board,
    row_number() OVER (
        PARTITION BY quarter_label, metric, board ORDER BY IF(board = 'rising', -score, score), company_name
    )::INTEGER AS position,
    company_name, score,
    amount AS current_value
FROM (
    SELECT quarter_label, metric, company_name, 'rising' AS board, delta AS score FROM market_movers
    UNION ALL
    SELECT quarter_label, metric, company_name, 'consistent', std_dev FROM market_stability
)
JOIN ranking_values USING (quarter_label, metric, company_name)
QUALIFY position <= 10
