"""Severity tiers and their offers as Column expressions.

The tier table (``offer_rules``) is configuration: a handful of rows. It is read once on
the driver, after checking its size, and turned into a ``CASE WHEN`` chain so that tier
lookups stay inside generated code instead of becoming a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.config import DEFAULT_TIERS

# A rules table larger than this is not configuration; refuse to inline it.
MAX_RULE_ROWS = 256


@dataclass(frozen=True)
class Tier:
    tier: str
    score_lower: float
    offer_id: str | None = None
    offer_name: str | None = None
    message_template: str | None = None
    channel: str | None = None
    min_duration_min: int | None = None
    cost_per_subscriber: float | None = None
    color: str | None = None


@dataclass(frozen=True)
class TierRules:
    """Tiers ordered by descending lower bound."""

    tiers: tuple[Tier, ...]

    @staticmethod
    def from_rows(rows) -> "TierRules":
        tiers = [Tier(**{k: r[k] for k in Tier.__dataclass_fields__ if k in r}) for r in rows]
        tiers.sort(key=lambda t: t.score_lower, reverse=True)
        return TierRules(tuple(tiers))

    @staticmethod
    def defaults() -> "TierRules":
        return TierRules(
            tuple(Tier(tier=t, score_lower=lo, offer_id=o, message_template=m) for lo, t, o, m in DEFAULT_TIERS)
        )

    def _chain(self, score: Column, attr: str) -> Column:
        """Value of ``attr`` of the tier with the greatest lower bound not above ``score``."""
        out = None
        for t in self.tiers:
            val = getattr(t, attr)
            lit = F.lit(val)
            cond = score >= F.lit(float(t.score_lower))
            out = F.when(cond, lit) if out is None else out.when(cond, lit)
        if out is None:
            return F.lit(None)
        return out

    def tier(self, score: Column) -> Column:
        return self._chain(score, "tier").cast("string")

    def offer_id(self, score: Column) -> Column:
        return self._chain(score, "offer_id").cast("string")

    def channel(self, score: Column) -> Column:
        return self._chain(score, "channel").cast("string")

    def color(self, score: Column) -> Column:
        return self._chain(score, "color").cast("string")

    def lookup(self, tier: Column, attr: str, cast: str = "string") -> Column:
        """Attribute of the tier whose name equals ``tier`` (exact text match)."""
        out = None
        for t in self.tiers:
            cond = tier == F.lit(t.tier)
            lit = F.lit(getattr(t, attr))
            out = F.when(cond, lit) if out is None else out.when(cond, lit)
        return (out if out is not None else F.lit(None)).cast(cast)

    def rank(self, tier: Column) -> Column:
        """Position of a tier by lower bound, 0 for the lowest; null for unknown names."""
        ordered = sorted(self.tiers, key=lambda t: t.score_lower)
        out = None
        for i, t in enumerate(ordered):
            cond = tier == F.lit(t.tier)
            out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
        return out if out is not None else F.lit(None).cast("int")

    def tier_by_rank(self, rank: Column) -> Column:
        ordered = sorted(self.tiers, key=lambda t: t.score_lower)
        out = None
        for i, t in enumerate(ordered):
            cond = rank == F.lit(i)
            out = F.when(cond, F.lit(t.tier)) if out is None else out.when(cond, F.lit(t.tier))
        return out if out is not None else F.lit(None).cast("string")


def load_tier_rules(offer_rules: DataFrame) -> TierRules:
    """Read the tier table to the driver after checking that it is configuration-sized."""
    rows = offer_rules.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"offer rules hold more than {MAX_RULE_ROWS} rows; not a tier table")
    return TierRules.from_rows([r.asDict() for r in rows])
