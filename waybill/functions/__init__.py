"""Column expressions shared by the operators."""

from waybill.functions.numeric import exact_sum, round_ratio, rounded_mean
from waybill.functions.timecalc import micros_between

__all__ = ["exact_sum", "round_ratio", "rounded_mean", "micros_between"]
