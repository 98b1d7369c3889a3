-- uses: filing_kpis_derived, period_filing_ranking
-- The best filing of each company period.
SELECT * EXCLUDE quarter
FROM filing_kpis_derived SEMI JOIN (FROM period_filing_ranking WHERE position = 1) USING (quarter, filing_id)
