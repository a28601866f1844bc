"""DataFrame-in, DataFrame-out building blocks: instances, statistics,
selection, projection, sampling, metrics and linear models."""
