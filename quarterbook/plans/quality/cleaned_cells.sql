-- uses: clean_filings, clean_facts, clean_taxonomy, clean_presentation
-- Every cell of the cleaned tables, as text.
SELECT 'sub' AS table_name, quarter, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_filings)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE quarter)))
UNION ALL
SELECT 'num' AS table_name, quarter, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_facts)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE quarter)))
UNION ALL
SELECT 'tag' AS table_name, quarter, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_taxonomy)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE quarter)))
UNION ALL
SELECT 'pre' AS table_name, quarter, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_presentation)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE quarter)))
