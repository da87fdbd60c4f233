"""Score abusive clauses with a weighted finite-state grammar."""
