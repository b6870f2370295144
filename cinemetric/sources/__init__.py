"""sources of cinemetric."""
