-- uses: cleaned_cells
-- Distinct and missing values of the categorical columns.
SELECT
    table_name, quarter, column_name,
    count(*) AS row_count,
    count(DISTINCT cell) AS unique_values,
    count(*) - count(cell) AS missing_values,
    2 * (count(DISTINCT cell) + max((cell IS NULL)::INTEGER)) <= count(*) AS low_cardinality
FROM cleaned_cells
WHERE table_name = 'sub' AND column_name IN ('form_type', 'country', 'countryinc', 'state', 'stprinc')
    OR table_name = 'num' AND column_name IN ('financial_tag', 'taxonomy_version', 'unit', 'co_registrant')
    OR table_name = 'tag' AND column_name IN ('data_type', 'normal_balance')
    OR table_name = 'pre' AND column_name IN ('statement_type', 'financial_tag', 'taxonomy_version')
GROUP BY ALL
