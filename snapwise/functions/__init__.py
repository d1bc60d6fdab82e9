"""Column-level rules shared by every job: parsing, keys, ratios and flags."""

from snapwise.functions.columns import (
    NULL_TOKENS,
    ccn,
    ccn_lenient,
    is_safety_net,
    is_suppressed,
    matches_any,
    quality_tier,
    round_half_away,
    safe_ratio,
    space_trim,
    surrogate_key,
    to_day,
    to_number,
    to_vintage_date,
    to_whole,
    whitespace_strip,
)

__all__ = [
    "NULL_TOKENS",
    "ccn",
    "ccn_lenient",
    "is_safety_net",
    "is_suppressed",
    "matches_any",
    "quality_tier",
    "round_half_away",
    "safe_ratio",
    "space_trim",
    "surrogate_key",
    "to_day",
    "to_number",
    "to_vintage_date",
    "to_whole",
    "whitespace_strip",
]
