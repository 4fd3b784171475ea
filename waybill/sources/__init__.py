"""Reading and writing the six shipment tables."""

from waybill.sources.tables import (
    BASE_TABLES,
    SCHEMAS,
    Tables,
    read_tables,
)

__all__ = ["BASE_TABLES", "SCHEMAS", "Tables", "read_tables"]
