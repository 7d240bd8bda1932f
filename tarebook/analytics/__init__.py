"""Analyses of yards, packers, trucks, customers and volumes over the shipment history."""
