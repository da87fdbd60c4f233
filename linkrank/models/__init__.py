"""Models trained on the link graph and on recorded run times."""
