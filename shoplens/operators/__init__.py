"""DataFrame -> DataFrame operators: cleaning, analytics, graph, audits, ranking."""
