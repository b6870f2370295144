"""streaming of cinemetric."""
