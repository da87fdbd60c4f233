"""Finding licence notices with a trained paragraph classifier that runs in built-in functions."""
