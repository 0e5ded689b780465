"""End-to-end recipes built from the operators (preprocessing, training, sweeps)."""
