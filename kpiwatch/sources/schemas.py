"""Declared schemas of the raw tables and of the KPI topic payload."""

from __future__ import annotations

from pyspark.sql import types as T

KPI_READINGS = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("rsrq_avg", T.DoubleType()),
        T.StructField("rsrp_avg", T.DoubleType()),
        T.StructField("throughput_mbps", T.DoubleType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("packet_loss_pct", T.DoubleType()),
        T.StructField("connected_users", T.LongType()),
        T.StructField("prb_utilization", T.DoubleType()),
        T.StructField("sinr_avg", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CELL_SITES = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("radio_type", T.StringType()),
        T.StructField("max_capacity_mbps", T.DoubleType()),
        T.StructField("install_year", T.IntegerType()),
        T.StructField("urban_density", T.StringType()),
        T.StructField("h3_r8", T.StringType()),
        T.StructField("h3_r7", T.StringType()),
    ]
)

KPI_LABELS = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("is_anomaly", T.IntegerType()),
        T.StructField("anomaly_type", T.StringType()),
    ]
)

FAULT_TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("resolved_at", T.TimestampType()),
        T.StructField("priority", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

# Raw tower export, columns in delivery order.
CELL_TOWERS = T.StructType(
    [
        T.StructField("radio", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("net", T.IntegerType()),
        T.StructField("area", T.IntegerType()),
        T.StructField("cell", T.LongType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("range", T.IntegerType()),
        T.StructField("samples", T.IntegerType()),
        T.StructField("changeable", T.IntegerType()),
        T.StructField("created", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("averageSignal", T.IntegerType()),
    ]
)

KPI_EVENTS = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SUBSCRIBERS = T.StructType(
    [
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("home_site_id", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("monthly_revenue", T.DoubleType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("monthly_usage_gb", T.DoubleType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
        T.StructField("activated_at", T.TimestampType()),
    ]
)

OFFER_RULES = T.StructType(
    [
        T.StructField("tier", T.StringType()),
        T.StructField("score_lower", T.DoubleType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("offer_name", T.StringType()),
        T.StructField("message_template", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("min_duration_min", T.IntegerType()),
        T.StructField("cost_per_subscriber", T.DoubleType()),
        T.StructField("color", T.StringType()),
    ]
)

CAMPAIGN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("estimated_affected", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TABLES = {
    "kpi_readings": KPI_READINGS,
    "cell_sites": CELL_SITES,
    "kpi_labels": KPI_LABELS,
    "fault_tickets": FAULT_TICKETS,
    "cell_towers": CELL_TOWERS,
    "kpi_events": KPI_EVENTS,
    "subscribers": SUBSCRIBERS,
    "offer_rules": OFFER_RULES,
    "campaign_requests": CAMPAIGN_REQUESTS,
}

# Fields of a KPI topic message. Every field is read as text so that a number sent as
# a string, or a value of the wrong type, does not void the whole message.
EVENT_PAYLOAD = T.StructType(
    [T.StructField(n, T.StringType()) for n in [
        "site_id", "timestamp", "rsrq_avg", "rsrp_avg", "throughput_mbps", "latency_ms",
        "packet_loss_pct", "connected_users", "prb_utilization", "sinr_avg", "published_at",
    ]]
)
