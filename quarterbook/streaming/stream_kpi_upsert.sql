-- uses: consolidate_kpis
-- The KPI table once all facts have arrived.
SELECT * FROM consolidate_kpis
