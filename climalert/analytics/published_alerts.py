"""Reports on published window alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from climalert.functions.times import seconds_between
from climalert.operators import window_alerts
from climalert.operators.payloads import with_payload
from climalert.operators.rules import RuleSet
from climalert.scaling.ranks import percentile_rank, values_at_ranks
from climalert.schemas import WINDOW_ALERT_PAYLOAD_SCHEMA


def audit(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Check whether the current rules would still raise each alert in the alert topic."""
    verdict = (
        when(col("code").isNull(), "unreadable")
        .when(col("confirmed").isNull(), "unknown_code")
        .when(col("confirmed"), "confirmed")
        .otherwise("out_of_range")
    )
    record_keys = ("msg_partition", "msg_offset")
    payload_fields = ("payload.code", "payload.t_avg", "payload.h_avg")
    alerts = with_payload(records, WINDOW_ALERT_PAYLOAD_SCHEMA).select(
        *record_keys, *payload_fields
    )
    return rules.confirm(alerts).select(*record_keys, "code", verdict.alias("verdict"))


def compute_publication_delays(records: DataFrame) -> DataFrame:
    """Report delay from window end to first publication, and message counts, per date and code."""
    alerts = (
        window_alerts.decode(records)
        .where(col("reason").isNull())
        .groupBy("window_start", "window_end", "code")
        .agg(F.min("msg_time").alias("first_sent"), count("*").alias("messages"))
        .select(
            col("window_start").cast("date").alias("alert_date"),
            "code",
            "messages",
            seconds_between(col("window_end"), col("first_sent")).alias("delay"),
        )
    )
    ranks = {
        "median_delay": percentile_rank(50),
        "p95_delay": percentile_rank(95),
        "max_delay": percentile_rank(100),
    }
    group_keys = ["alert_date", "code"]
    delays = values_at_ranks(
        alerts, group_keys, "delay", cell_width=1, ranks=ranks, totals=["messages"]
    )
    return delays.select(*group_keys, col("size").alias("alerts"), "messages", *ranks)
