"""Reusable DataFrame operators: ranking, scaling, shares, top-k, polarity
scoring, graph algorithms, sketches, keyed merges and text models."""
