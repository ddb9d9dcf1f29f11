"""Generate a proposed rule file from the site's historical readings."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from climalert.functions.numbers import integer_divide
from climalert.operators.rules import (
    DISABLED_SENTINEL,
    RuleSet,
    unpivot_averages,
    parse_rules,
)
from climalert.operators.windows import window_averages
from climalert.scaling.ranks import Rank, values_at_ranks
from climalert.schemas import RULE_BOUND_COLUMNS, RULE_COLUMNS
from climalert.settings import Settings, SettingsError
from climalert.sources.files import materialize
from climalert.sources.reading_log import read_log
from climalert.sources.rule_file import read_rule_file, write_rule_file

_HISTOGRAM_BIN_WIDTH = 0.125


def propose_rules(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write rules that flag the log's most extreme windows, and show how often each would fire.

    ``proposed_rule_file`` must not exist yet, so nothing is ever overwritten. Returns the rules as
    the alert jobs would load them from that file, with the number of ``windows`` each one matches.
    """
    path = settings.path("proposed_rule_file")
    if path.rstrip("/") == (settings.rule_file or "").rstrip("/"):
        raise SettingsError("proposed_rule_file must not be the rule_file in force")
    log = read_log(spark, settings)
    averages = window_averages(log, "reading_time", settings.windows).select(
        "t_avg", "h_avg"
    )
    averages = materialize(averages)
    proposed_rules = propose_rules_for_extremes(
        averages, settings.proposals.flagged_share
    )
    write_rule_file(proposed_rules.repartition(1).sortWithinPartitions("id"), path)

    raw_rules = read_rule_file(spark, path)
    matches = RuleSet.of(raw_rules).alerts(averages)
    match_counts = matches.groupBy(col("rule_id").cast("int").alias("id")).count()
    rules_with_counts = parse_rules(raw_rules).join(match_counts, "id", "left")
    rules = materialize(
        rules_with_counts.select(*RULE_COLUMNS, zeroifnull("count").alias("windows"))
    )
    rules.orderBy("id").show(truncate=False)
    return rules


def propose_rules_for_extremes(averages: DataFrame, flagged_share: float) -> DataFrame:
    """Build raw dry, wet, cold and hot rules, each flagging at most ``flagged_share`` of windows.

    The inner bounds are exact quantiles of the averages, rounded outwards to integers. Rules with
    an empty range are kept. A metric with no averages gets no rules.
    """
    tail_fraction = Fraction(flagged_share).limit_denominator()
    ranks = {
        "low": _quantile_rank(tail_fraction),
        "high": _quantile_rank(1 - tail_fraction),
    }
    quantiles = values_at_ranks(
        unpivot_averages(averages), ["metric"], "average", _HISTOGRAM_BIN_WIDTH, ranks
    )
    low, high = floor("low"), ceil("high")
    humidity_rules = array(
        _build_rule_struct(
            1, "Drier than usual for this site", humidity_min=0, humidity_max=low
        ),
        _build_rule_struct(
            2, "Wetter than usual for this site", humidity_min=high, humidity_max=100
        ),
    )
    temperature_rules = array(
        _build_rule_struct(
            3,
            "Colder than usual for this site",
            temperature_min=-300,
            temperature_max=low,
        ),
        _build_rule_struct(
            4,
            "Hotter than usual for this site",
            temperature_min=high,
            temperature_max=300,
        ),
    )
    rules = when(col("metric") == "humidity", humidity_rules).otherwise(
        temperature_rules
    )
    return quantiles.where(col("size") > 0).select(inline(rules))


def _quantile_rank(quantile: Fraction) -> Rank:
    """Return a rank function for ``ceil(size * quantile)``, using integers to avoid rounding error."""
    numerator, denominator = quantile.as_integer_ratio()
    return lambda size: integer_divide(size * numerator + denominator - 1, denominator)


def _build_rule_struct(rule_id: int, message: str, **bounds: Column | int) -> Column:
    fields = dict.fromkeys(RULE_BOUND_COLUMNS, DISABLED_SENTINEL) | bounds
    fields |= {"id": rule_id, "code": 100 + rule_id, "message": message}
    return struct(
        *[lit(fields[name]).cast("string").alias(name) for name in RULE_COLUMNS]
    )
