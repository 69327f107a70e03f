"""DataFrame operators: readings to series, modelling frame, features, quantiles, metrics."""
