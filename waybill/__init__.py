"""waybill: shipment-performance analytics on Spark.

Loads orders, shipments and scanner events, checks and repairs them,
rebuilds one row per shipment journey and aggregates KPI marts that show
where deliveries run late and what the delays cost.  Every operator is a
function from DataFrames to a DataFrame; jobs in :mod:`waybill.jobs` wire
them to a folder of tables.
"""

__all__ = ["STAGES"]

# The six journey stages, in journey order.
STAGES = ("ORDERED", "PICKED", "PACKED", "SHIPPED", "IN_TRANSIT", "DELIVERED")
