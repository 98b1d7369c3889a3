-- The delivered tag rows renamed, trimmed and typed.
SELECT
    regexp_replace(tag, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS financial_tag,
    regexp_replace(version, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS taxonomy_version,
    custom AS is_custom,
    abstract AS is_abstract,
    regexp_replace(datatype, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS data_type,
    regexp_replace(iord, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS balance_type,
    regexp_replace(crdr, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS normal_balance,
    regexp_replace(tlabel, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS label,
    regexp_replace(doc, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS description,
    quarter
FROM raw_tag
