"""Column names, defaults and fixed parameters shared by the jobs."""

from __future__ import annotations

KEY = ["site_id", "timestamp"]

# The eight KPIs of a reading, in their canonical order.
KPIS = [
    "rsrq_avg",
    "rsrp_avg",
    "throughput_mbps",
    "latency_ms",
    "packet_loss_pct",
    "connected_users",
    "prb_utilization",
    "sinr_avg",
]

# Value used for a missing KPI when a reading is conformed, in KPI order.
KPI_DEFAULTS = {
    "rsrq_avg": -11.0,
    "rsrp_avg": -95.0,
    "throughput_mbps": 25.0,
    "latency_ms": 20.0,
    "packet_loss_pct": 0.5,
    "connected_users": 50,
    "prb_utilization": 0.4,
    "sinr_avg": 12.0,
}

# Reading interval of the KPI panel, in minutes.
INTERVAL_MIN = 5

# Score at or above which a reading counts as anomalous.
ANOMALY_THRESHOLD = 0.65

# Ensemble weights of the three detectors.
ENSEMBLE_WEIGHTS = {"prophet_score": 0.30, "if_score": 0.35, "lstm_score": 0.35}

# Default severity tiers (lower bound, tier, offer id, trigger message), highest first.
# Used where a job has no offer_rules table to read, such as the online stream.
DEFAULT_TIERS = [
    (0.85, "critical", "week_free", "1 week free service"),
    (0.65, "severe", "day_pass", "Free day pass"),
    (0.40, "moderate", "data_5gb", "5GB bonus data + apology"),
    (0.20, "mild", "data_1gb", "1GB bonus data"),
    (0.0, "normal", None, None),
]

# Warning and critical levels of the KPI alert rules: (kpi, warning, critical, bad_when).
KPI_LEVELS = [
    ("rsrq_avg", -14.0, -17.0, "low"),
    ("rsrp_avg", -105.0, -115.0, "low"),
    ("throughput_mbps", 5.0, 2.0, "low"),
    ("latency_ms", 80.0, 150.0, "high"),
    ("packet_loss_pct", 2.0, 5.0, "high"),
]

# Site encodings: urban density and radio type scores; any other value takes the fallback.
DENSITY_SCORES = {"dense": 4, "urban": 3, "suburban": 2, "rural": 1}
DENSITY_FALLBACK = 2
RADIO_SCORES = {"NR": 3, "LTE+NR": 2, "LTE": 1, "UMTS": 0}
RADIO_FALLBACK = 1

# Status band colours of the site map.
STATUS_COLORS = {"alert": "#e74c3c", "warn": "#f39c12", "ok": "#2ecc71"}

# Campaign offers by requested severity: offer id and offer name.
CAMPAIGN_OFFERS = {
    "mild": ("data_1gb", "1GB Data Bonus"),
    "moderate": ("data_5gb", "5GB Data Bonus"),
    "severe": ("day_pass", "Free Day Pass"),
    "critical": ("week_free", "1 Week Free"),
}

# Return-on-offer assumptions: subscribers per alert, churn cut, monthly revenue per user,
# and cost per subscriber by tier.
ROI_SUBSCRIBERS = 80
ROI_CHURN_CUT = 0.23
ROI_ARPU = 62.0
ROI_COST_PER_SUBSCRIBER = {"mild": 1.5, "moderate": 5.0, "severe": 20.0, "critical": 62.0}
ROI_COST_FALLBACK = 1.5

# Alert topics.
ALERT_TOPIC = "anomaly-alerts"
MARKETING_TOPIC = "marketing-triggers"
KPI_TOPIC = "network-kpis"
