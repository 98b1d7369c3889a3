-- The delivered pre rows renamed, trimmed and typed.
SELECT
    regexp_replace(adsh, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS filing_id,
    report AS report_number,
    line AS line_number,
    regexp_replace(stmt, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS statement_type,
    inpth AS is_parenthetical,
    regexp_replace(rfile, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS report_file,
    regexp_replace(tag, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS financial_tag,
    regexp_replace(version, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS taxonomy_version,
    regexp_replace(plabel, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS presentation_label,
    quarter
FROM raw_pre
