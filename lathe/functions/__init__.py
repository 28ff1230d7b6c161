"""Column expressions shared by the operators: key hashes, flags and parsers."""

from lathe.functions.keys import unit_hash
from lathe.functions.scalar import flag_equals, flag_in, threshold

__all__ = ["unit_hash", "flag_equals", "flag_in", "threshold"]
