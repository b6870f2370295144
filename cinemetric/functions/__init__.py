"""Column expressions shared across operators."""
from cinemetric.functions.text import parse_finite_double, parse_int32, strip_controls, tokens

__all__ = ["parse_finite_double", "parse_int32", "strip_controls", "tokens",
           ]
