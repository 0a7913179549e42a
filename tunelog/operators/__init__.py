"""DataFrame operators: ordered numbering, first-seen dimensions, checks and merges."""
