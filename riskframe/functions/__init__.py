"""Column-level helpers shared by the operators."""

from riskframe.functions.hashing import portable_hash
from riskframe.functions.text import normalise_code, normalise_text

__all__ = ["portable_hash", "normalise_code", "normalise_text"]
