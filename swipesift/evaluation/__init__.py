"""Model evaluation. Inputs have a `label` of 0 or 1 and a `score` in [0, 1]."""
