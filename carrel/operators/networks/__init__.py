"""Graph analytics on the bipartite member-book graph built from loans."""
