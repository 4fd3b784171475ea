-- uses: mart_kpi_daily, mart_carrier_performance, mart_warehouse_performance, mart_lane_performance
-- Row count of each stored mart.
SELECT 'mart_carrier_performance' AS mart, count(*)::BIGINT AS rows FROM mart_carrier_performance
UNION ALL SELECT 'mart_kpi_daily', count(*)::BIGINT FROM mart_kpi_daily
UNION ALL SELECT 'mart_lane_performance', count(*)::BIGINT FROM mart_lane_performance
UNION ALL SELECT 'mart_warehouse_performance', count(*)::BIGINT FROM mart_warehouse_performance
