"""On-hand stock and the stock movement journal."""
