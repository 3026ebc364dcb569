"""Jobs that create, load, cluster and scan tables."""
