"""KPI topic messages: decoding payloads into readings and encoding readings as payloads.

Both directions are plain Column expressions (``from_json`` / ``to_json``), so they run
inside generated code in batch jobs and in streaming queries alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiwatch.config import KPIS
from kpiwatch.functions.numeric import rint
from kpiwatch.sources.schemas import EVENT_PAYLOAD

# Accepted timestamp text: date, 'T' or space, time, optional fraction, optional Z or offset.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def parse_timestamp(text: Column) -> Column:
    """Timestamp from text in the accepted forms (no offset means UTC); null otherwise."""
    ok = text.rlike(TIMESTAMP_PATTERN)
    return F.when(ok, F.try_to_timestamp(F.regexp_replace(text, " ", "T")))


#: Only standard JSON counts: double quotes, and no NaN or infinity outside quotes.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


#: Stands behind the payload in the text that is parsed, so that it shows where the payload ends.
END = "end of payload"


def with_fields(events: DataFrame) -> DataFrame:
    """``events`` with ``fields``, those of a payload that is one JSON object and nothing else; null for any other text.

    The parser stops after the first value, so the payload is parsed as the first of two elements
    of an array: other text, or text that closes the array itself, moves or hides the second. The
    parsed array comes from a generator, which the optimizer doesn't copy into the expressions that
    use it. So each message is parsed once.
    """
    pair = F.from_json(F.concat(F.lit("["), "payload", F.lit(f',{{"site_id":"{END}"}}]')), T.ArrayType(EVENT_PAYLOAD), JSON_OPTIONS)
    parsed = events.select("*", F.explode(F.array(pair)).alias("_pair"))
    whole = F.col("payload").rlike(r"^\s*\{") & (F.size("_pair") == 2) & (F.get("_pair", F.lit(1))["site_id"] == END)
    return parsed.withColumn("fields", F.when(whole, F.get("_pair", F.lit(0)))).drop("_pair")


def decoded_columns(p: Column) -> dict[str, Column]:
    """Typed reading from the fields of a payload, with the consumer's defaults for missing values.

    Text that spells no finite number, and a user count beyond a long, count as missing.
    """
    out: dict[str, Column] = {
        "site_id": F.coalesce(p["site_id"], F.lit("unknown")),
        "timestamp": parse_timestamp(p["timestamp"]),
    }
    for k in KPIS:
        num = p[k].try_cast("double")
        num = F.when(F.abs(num) < float("inf"), num)
        out[k] = F.coalesce(num.try_cast("long"), F.lit(0).cast("long")) if k == "connected_users" else F.coalesce(num, F.lit(0.0))
    out["published_at"] = parse_timestamp(p["published_at"])
    return out


def decode_events(events: DataFrame) -> DataFrame:
    """Messages whose payload yields a parseable timestamp, as typed readings.

    Every other message is a decoding error (see :func:`decoding_errors`). Repeated
    deliveries are kept, one row each, with their partition, offset and arrival time.
    """
    cols = decoded_columns(F.col("fields"))
    return with_fields(events).select("kafka_partition", "kafka_offset", "received_at", *[v.alias(k) for k, v in cols.items()]).filter(
        F.col("timestamp").isNotNull()
    ).select("kafka_partition", "kafka_offset", "site_id", "timestamp", *KPIS, "published_at", "received_at")


def decoding_errors(events: DataFrame) -> DataFrame:
    """Messages that do not decode, with their offsets, for a quarantine table."""
    ts = decoded_columns(F.col("fields"))["timestamp"]
    return with_fields(events).filter(ts.isNull()).select("kafka_partition", "kafka_offset", "msg_key", "payload", "received_at")


def encode_readings(r: DataFrame, now: Column | None = None) -> Column:
    """JSON payload of a reading: KPIs rounded half to even (3 places; 4 for loss and PRB)."""
    now = now if now is not None else F.current_timestamp()
    fields = [F.col("site_id").alias("site_id"),
              F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp")]
    for k in KPIS:
        if k == "connected_users":
            fields.append(F.col(k).cast("long").alias(k))
        else:
            fields.append(rint(F.col(k), 4 if k in ("packet_loss_pct", "prb_utilization") else 3).alias(k))
    fields.append(F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("published_at"))
    return F.to_json(F.struct(*fields))
