"""DataFrame-in, DataFrame-out operators: graph shape, ranking, states, sketches."""
