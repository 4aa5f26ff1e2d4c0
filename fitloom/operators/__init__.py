"""DataFrame-to-DataFrame operators: projections, splits, encoders, models."""
