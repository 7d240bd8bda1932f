"""Distance, visit, delivery and route analytics based on truck GPS points."""
