-- uses: mart_kpi_daily
-- After merging the second load the stored mart equals the full daily mart.
SELECT * FROM mart_kpi_daily
