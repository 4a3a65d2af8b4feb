"""Reusable DataFrame operators the analyses are composed from."""

from logscope.operators.hours import fill_hours
from logscope.operators.ranking import top_k, top_ties
from logscope.operators.threshold import above_quantile, quantile_threshold

__all__ = ["above_quantile", "fill_hours", "quantile_threshold", "top_k", "top_ties"]
