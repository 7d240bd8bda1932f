"""Models fitted to the shipment history using Spark MLlib and simple aggregations."""
