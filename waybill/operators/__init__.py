"""DataFrame-to-DataFrame operators over the shipment tables."""
