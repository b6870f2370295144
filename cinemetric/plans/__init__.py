"""plans of cinemetric."""
