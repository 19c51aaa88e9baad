"""Scalar column helpers shared by the operators."""

from tickwise.functions.numeric import (
    round_half_away, round_div_half_away, safe_div, finite)
from tickwise.functions.timeparse import (
    parse_iso_offset, utc_date, utc_floor, seconds_between, epoch_micros)
from tickwise.functions.symbols import unicode_upper

__all__ = ["round_half_away", "round_div_half_away", "safe_div", "finite",
           "parse_iso_offset", "utc_date", "utc_floor", "seconds_between",
           "epoch_micros", "unicode_upper"]
