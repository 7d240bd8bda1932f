"""Batch jobs that load and update the shipment store and its derived tables."""
