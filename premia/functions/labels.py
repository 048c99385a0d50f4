"""Code <-> label mappings used by the policy table and the quote form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicle segments (Type_risk codes) and their names.
SEGMENT_NAMES = {1: "Motorbike", 2: "Van", 3: "Passenger Car", 4: "Agricultural Vehicle"}
ALL = "All"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_name(c: Column | str) -> Column:
    """Segment name for codes 1-4; other codes as their number in text; NULL stays NULL."""
    c = _col(c)
    expr = None
    for code, name in SEGMENT_NAMES.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr.otherwise(c.cast("string"))


def segment_name_or_all(c: Column | str) -> Column:
    """Segment name for codes 1-4, and 'All' for anything else (NULL included)."""
    c = _col(c)
    expr = None
    for code, name in SEGMENT_NAMES.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr.otherwise(ALL)


def decode_drivers(c: Column | str) -> Column:
    """Second_driver: 0 one driver, 1 multiple drivers, other values as text."""
    c = _col(c)
    return F.when(c == 0, "one driver").when(c == 1, "multiple drivers").otherwise(c.cast("string"))


def decode_channel(c: Column | str) -> Column:
    """Distribution_channel: '0' Agent, '1' Insurance brokers, anything else Other."""
    c = _col(c)
    return F.when(c == "0", "Agent").when(c == "1", "Insurance brokers").otherwise("Other")


def decode_payment(c: Column | str) -> Column:
    """Payment: 0 Annual, 1 Half-yearly administrative, else NULL."""
    c = _col(c)
    return F.when(c == 0, "Annual").when(c == 1, "Half-yearly administrative")


# Quote form menu labels -> policy codes (exact, case-sensitive match).
FORM_VEHICLE_TYPES = {"Motorbike": 1, "Van": 2, "Passenger Car": 3, "Agricultural Vehicle": 4}
FORM_VEHICLE_DEFAULT = 3


def encode_vehicle_type(c: Column | str) -> Column:
    c = _col(c)
    expr = None
    for label, code in FORM_VEHICLE_TYPES.items():
        expr = F.when(c == label, code) if expr is None else expr.when(c == label, code)
    return expr.otherwise(FORM_VEHICLE_DEFAULT).cast("int")


def encode_flag(c: Column | str, label: str) -> Column:
    """1 when the text equals label exactly, else 0."""
    return F.when(_col(c) == label, 1).otherwise(0).cast("int")


def encode_text(c: Column | str, label: str, hit: str, miss: str) -> Column:
    """hit when the text equals label exactly, else miss."""
    return F.when(_col(c) == label, F.lit(hit)).otherwise(F.lit(miss))


def format_price(c: Column | str) -> Column:
    """Round to cents (half to even), always print two decimals, append ' €'."""
    c = _col(c)
    return F.concat(F.bround(c, 2).cast("decimal(38,2)").cast("string"), F.lit(" €"))
