"""DataFrame operators: cleaning, encoding, splitting, scaling, models, metrics."""
