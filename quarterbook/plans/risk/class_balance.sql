-- uses: distress_labels
-- The size and weight of each class.
SELECT
    risk_label, risk_name,
    count(filing_id) AS row_count,
    count(filing_id) / nullif(sum(count(filing_id)) OVER (), 0) AS share,
    sum(count(filing_id)) OVER () / nullif(3 * count(filing_id), 0) AS class_weight
FROM (VALUES (0, 'Low Risk'), (1, 'Medium Risk'), (2, 'High Risk')) classes (risk_label, risk_name)
LEFT JOIN distress_labels USING (risk_label)
GROUP BY risk_label, risk_name
