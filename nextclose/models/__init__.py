"""Gradient-boosted trees: one model per index, one model over all stocks, and stored ensembles."""
