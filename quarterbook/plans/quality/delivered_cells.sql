-- Every cell of the delivered tables, as text under its cleaned column name.
SELECT 'sub' AS table_name, quarter, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sub)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    "adsh" AS filing_id, "cik" AS company_id, "name" AS company_name, "sic" AS sic_code, "countryba" AS country,
    "stprba" AS state, "cityba" AS city, "zipba" AS zip_code, "bas1" AS address_line1, "bas2" AS address_line2,
    "period" AS report_period, "fy" AS fiscal_year, "fp" AS fiscal_period, "filed" AS filing_date,
    "form" AS form_type, "accepted" AS accepted, "countryinc" AS countryinc, "stprinc" AS stprinc
))
UNION ALL
SELECT 'num' AS table_name, quarter, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_num)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    "adsh" AS filing_id, "tag" AS financial_tag, "version" AS taxonomy_version, "ddate" AS report_date,
    "qtrs" AS quarters, "uom" AS unit, "segments" AS segment, "coreg" AS co_registrant, "value" AS reported_value,
    "footnote" AS footnote
))
UNION ALL
SELECT 'tag' AS table_name, quarter, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_tag)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    "tag" AS financial_tag, "version" AS taxonomy_version, "custom" AS is_custom, "abstract" AS is_abstract,
    "datatype" AS data_type, "iord" AS balance_type, "crdr" AS normal_balance, "tlabel" AS label,
    "doc" AS description
))
UNION ALL
SELECT 'pre' AS table_name, quarter, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_pre)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    "adsh" AS filing_id, "report" AS report_number, "line" AS line_number, "stmt" AS statement_type,
    "inpth" AS is_parenthetical, "rfile" AS report_file, "tag" AS financial_tag, "version" AS taxonomy_version,
    "plabel" AS presentation_label
))
