"""operators of cinemetric."""
