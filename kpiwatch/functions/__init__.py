"""Column-level helpers that keep expressions inside Spark's generated code."""

from kpiwatch.functions.numeric import clip, nan_to_null, rint, safe_div
from kpiwatch.functions.tiers import TierRules, load_tier_rules

__all__ = ["clip", "nan_to_null", "rint", "safe_div", "TierRules", "load_tier_rules"]
