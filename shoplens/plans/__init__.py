"""Multi-step plans: the sales fact, order documents, refreshes and merges."""
