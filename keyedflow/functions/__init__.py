"""Column expressions shared by the operators (all JVM-side built-ins)."""

from .keys import key_or_empty, utf16_parity, java_string_hash
from .time import to_millis, from_millis, floor_to, tumbling_start, utc_date

__all__ = [
    "key_or_empty", "utf16_parity", "java_string_hash",
    "to_millis", "from_millis", "floor_to", "tumbling_start", "utc_date",
    
    
]
