"""Alert routing, notifications and delivery reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import arrival_day, arrival_lag_seconds, has_valid_time
from fleetlens.functions.json_text import message_to_json
from fleetlens.functions.messages import ALERT_CODES, ROUTES, is_alert, route
from fleetlens.functions.numbers import percent
from fleetlens.operators.decoding import decode_messages, decode_valid_messages
from fleetlens.schemas import MESSAGE_FIELDS

# Alert email headers. The addresses are placeholders, to be set by the operator.
SUBJECT = "ALERT! DRONE !"
SENDER = "alerts@example.com"
RECIPIENT = "dispatch@example.com"


def route_records(
    records: DataFrame, codes: Sequence[float] = ALERT_CODES
) -> DataFrame:
    """Assign each record a `route` and rebuild each alert's `payload` from known fields only."""
    payload = F.when(is_alert(codes), message_to_json())
    decoded = decode_messages(records)
    return decoded.select(
        "msg_offset", route(codes).alias("route"), payload.alias("payload")
    )


def notifications(
    records: DataFrame, sender: str = SENDER, recipient: str = RECIPIENT
) -> DataFrame:
    """Build one email per record, using the payload as its `body` without validation."""
    headers = {
        "sender": F.lit(sender),
        "recipient": F.lit(recipient),
        "subject": F.lit(SUBJECT),
    }
    return records.withColumns(headers).withColumnRenamed("payload", "body")


def count_by_route(
    sources: dict[str, DataFrame], codes: Sequence[float] = ALERT_CODES
) -> DataFrame:
    """Count decoded records by route, including empty routes, with one column per named source."""
    spark = next(iter(sources.values())).sparkSession
    routed = spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(ROUTES))).alias("route"), F.lit(None).alias("place")
    )
    for source, records in sources.items():
        routed = routed.union(records.select(route(codes), F.lit(source)))
    counts = [F.count_if(F.col("place") == source).alias(source) for source in sources]
    return routed.groupBy("route").agg(*counts)


def reconcile_alerts(messages: DataFrame, alert_topic: DataFrame) -> DataFrame:
    """Compare each distinct alert's `stored` (lake) and `published` counts and add a `status`."""
    lake_alerts = (
        messages.filter(is_alert()).select(*MESSAGE_FIELDS, "msg_offset").distinct()
    )
    topic_alerts = decode_valid_messages(alert_topic).select(*MESSAGE_FIELDS)
    stored = F.col("stored")
    published = F.col("published")
    status = (
        F.when(stored == 0, "unexpected")
        .when(published < stored, "lost")
        .when(published > stored, "repeated")
        .otherwise("ok")
    )
    return (
        lake_alerts.unionByName(topic_alerts, allowMissingColumns=True)
        .groupBy(*MESSAGE_FIELDS)
        .agg(
            F.count("msg_offset").alias("stored"),
            F.count_if(F.isnull("msg_offset")).alias("published"),
        )
        .withColumn("status", status)
    )


def compute_alert_timeliness(
    alert_topic: DataFrame, sla_seconds: float = 60
) -> DataFrame:
    """Count the alerts published within `sla_seconds` of their event time, per arrival day.

    Duplicate alerts count once, at their first arrival. Alerts whose event time is invalid or
    later than their arrival time are counted as `untimed`.
    """
    delay = F.when(
        has_valid_time() & (arrival_lag_seconds() >= 0), arrival_lag_seconds()
    )
    return (
        decode_valid_messages(alert_topic)
        .filter(is_alert())
        .groupBy(*MESSAGE_FIELDS)
        .agg(F.min("arrived_at").alias("arrived_at"))
        .select(arrival_day().alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(F.isnull("delay")).alias("untimed"),
            F.count_if(F.col("delay") <= sla_seconds).alias("on_time"),
            F.max("delay").alias("longest_delay"),
        )
        .withColumn(
            "on_time_pct", percent("on_time", F.col("alerts") - F.col("untimed"))
        )
    )
