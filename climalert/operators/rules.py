"""Parse and validate alert rules, and match averages against them.

A rule has an open interval for each metric and fires when ``low < average < high``. Equal bounds,
such as the conventional -999 for both, therefore disable a metric without any special handling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    struct,
    trim,
    when,
)

from climalert.functions.measures import null_as_false, explode_metrics
from climalert.functions.numbers import clamp, parse_decimal, parse_integer
from climalert.scaling.lookups import Lookup
from climalert.schemas import RULE_BOUND_COLUMNS, RULE_COLUMNS
from climalert.sources.files import materialize

DISABLED_SENTINEL = -999

# Rule sets up to this size are broadcast. Each rule expands to at most 2 metrics times 49 bands.
BROADCAST_BYTES = 512 * 1024
_MAX_BANDS_PER_RULE = 2 * 49
_BYTES_PER_ROW = 128

# Metric values are binned into bands; values outside the domain are clamped to the outer two.
_BAND_DOMAIN = (-128.0, 256.0)
_BAND_WIDTH = 8
_NUM_SHARDS = 8


def parse_rules(cells: DataFrame) -> DataFrame:
    """Parse rule ids and bounds as numbers. An invalid field becomes null; others are unaffected."""
    return cells.select(
        parse_integer(trim("id")).alias("id"),
        *[_parse_bound(name).alias(name) for name in RULE_BOUND_COLUMNS],
        *[nullif(name, lit("")).alias(name) for name in ("code", "message")],
    )


def check_rules(cells: DataFrame) -> DataFrame:
    """Return one row per rule and metric, stating whether the range can fire and, if not, why."""
    id_counts = cells.groupBy("id").agg(count("*").alias("uses"))
    is_blank = {name: ~null_as_false(trim(name) != "") for name in RULE_BOUND_COLUMNS}
    missing = (
        is_blank["temperature_min"] | is_blank["temperature_max"],
        is_blank["humidity_min"] | is_blank["humidity_max"],
    )
    low, high = col("low"), col("high")
    status = (
        when(col("missing"), "missing")
        .when(low.isNull() | high.isNull(), "bad_number")
        .when((low == DISABLED_SENTINEL) & (high == DISABLED_SENTINEL), "off")
        .when(low >= high, "empty")
        .otherwise("live")
    )
    return (
        cells.join(id_counts, "id", "left")
        .select("id", "code", "uses", _metric_ranges(missing=missing))
        .select(
            col("id").alias("rule_id"),
            "code",
            "metric",
            "low",
            "high",
            status.alias("status"),
            null_as_false(col("uses") > 1).alias("id_repeated"),
        )
    )


class RuleMatcher:
    """Matches rules against batch or streaming DataFrames of averages.

    Matching is a range join implemented as an equi-join: ``banded`` has a row for every band that
    a range overlaps, and each average joins only on its own band. The rules are broadcast if
    ``small`` is set, based on their estimated size, and shuffled otherwise.
    """

    banded: DataFrame
    small: bool

    def alerts(self, averages: DataFrame) -> DataFrame:
        """Match ``t_avg`` and ``h_avg``, returning a row per input row, matching rule and metric.

        Adds ``metric``, ``rule_id``, ``code`` and ``message``. Duplicate rules yield duplicate rows.
        """
        matches = self._join_by_band(
            unpivot_averages(averages), self.banded, _matches()
        )
        return matches.drop("average", "low", "high")

    def outcomes(self, averages: DataFrame) -> DataFrame:
        """Return the ``alerts``, plus a row with ``matched`` false for each unmatched metric."""
        joined = self._join_by_band(
            unpivot_averages(averages), self.banded, _matches(), "left"
        )
        return joined.withColumn("matched", col("low").isNotNull()).drop(
            "average", "low", "high"
        )

    def matching_codes(self, values: DataFrame) -> DataFrame:
        """Return a row per input row (``metric``, ``average``) and matching non-null ``code``.

        Where ranges of one code overlap, an average matches only the one with the smallest lower
        bound, which avoids a shuffle to deduplicate the result.
        """
        window_spec = Window.partitionBy("metric", "band", "code").orderBy(
            "low", "high"
        )
        prev_max_high = F.max("high").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_code = self.banded.where(col("code").isNotNull())
        ranges = with_code.select(
            "metric", "band", "code", "low", "high", prev_max_high.alias("covered")
        )
        is_first_match = _matches() & ~null_as_false(col("average") < col("covered"))
        matches = self._join_by_band(values, ranges, is_first_match)
        return matches.drop("low", "high", "covered")

    def with_codes(self, values: DataFrame, name: str = "codes") -> DataFrame:
        """Add an array of the ``matching_codes`` for each row's ``metric`` and ``average``."""
        ranges = _group_ranges(self.banded, ["metric", "band"])
        matches = F.filter(
            "ranges", lambda r: _in_open_interval(col("average"), r["low"], r["high"])
        )
        codes = coalesce(array_distinct(matches["code"]), array())
        joined = self._join_by_band(values, ranges, how="left")
        return joined.withColumn(name, codes).drop("ranges")

    def _join_by_band(
        self,
        values: DataFrame,
        banded: DataFrame,
        condition: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        values = values.withColumn("band", _band_index(col("average")))
        lookup = Lookup(banded, self.small)
        return lookup.join_to(values, ["metric", "band"], how, condition).drop("band")


@dataclass(frozen=True)
class MaterializedRules(RuleMatcher):
    """Rule ranges parsed, banded and materialized once, for jobs that match on every trigger."""

    banded: DataFrame
    small: bool

    @classmethod
    def of(cls, cells: DataFrame) -> Self:
        """Materialize a rule file's ranges and estimate their size. Later edits have no effect."""
        banded = materialize(_banded_ranges(cells))
        size_bytes = _estimate_size_bytes(banded.select("rule_id", "code", "message"))
        return cls(banded, size_bytes <= BROADCAST_BYTES * _MAX_BANDS_PER_RULE)


@dataclass(frozen=True)
class RuleSet(RuleMatcher):
    """A matcher that retains the raw rules, so it can also confirm alerts and explain matches."""

    cells: DataFrame
    small: bool

    @classmethod
    def of(cls, cells: DataFrame) -> Self:
        """Build a rule set from raw string columns, checking if it is small enough to broadcast."""
        return cls(cells, _estimate_size_bytes(cells) <= BROADCAST_BYTES)

    @property
    def banded(self) -> DataFrame:
        return _banded_ranges(self.cells)

    def confirm(self, alerts: DataFrame) -> DataFrame:
        """Add ``confirmed``: whether the row's ``code`` fires on its averages; null if unknown."""

        def matches_range(rule_range: Column) -> Column:
            is_temperature = rule_range["metric"] == "temperature"
            average = when(is_temperature, col("t_avg")).otherwise(col("h_avg"))
            return null_as_false(
                _in_open_interval(average, rule_range["low"], rule_range["high"])
            )

        ranges_by_code = _group_ranges(
            self.cells.select("code", _metric_ranges()), ["code"]
        )
        joined = Lookup(ranges_by_code, self.small).join_to(alerts, ["code"], "left")
        return joined.withColumn("confirmed", exists("ranges", matches_range)).drop(
            "ranges"
        )

    def explain(self, averages: DataFrame) -> DataFrame:
        """Evaluate every rule on every row, adding ``temperature_match`` and ``humidity_match``.

        Rules are hashed into shards and each row is replicated to every shard, so no single task
        has to hold a large rule set.
        """
        rules = self.cells.select(
            pmod(F.hash(*RULE_COLUMNS), lit(_NUM_SHARDS)).alias("shard"),
            col("id").alias("rule_id"),
            "code",
            *[_parse_bound(name).alias(name) for name in RULE_BOUND_COLUMNS],
        )
        shards = explode(sequence(lit(0), lit(_NUM_SHARDS - 1)))
        match_columns = {
            f"{metric}_match": null_as_false(
                _in_open_interval(
                    col(avg_column), col(f"{metric}_min"), col(f"{metric}_max")
                )
            )
            for metric, avg_column in (("temperature", "t_avg"), ("humidity", "h_avg"))
        }
        joined = Lookup(rules, self.small).join_to(
            averages.withColumn("shard", shards), ["shard"]
        )
        return joined.withColumns(match_columns).drop("shard", *RULE_BOUND_COLUMNS)


def unpivot_averages(averages: DataFrame) -> DataFrame:
    """Unpivot ``t_avg`` and ``h_avg`` into ``metric`` and ``average``, keeping all input columns."""
    return averages.select("*", explode_metrics(average=("t_avg", "h_avg")))


@cache
def _parse_bound(name: str) -> Column:
    return parse_decimal(trim(name))


def _metric_ranges(**extra_columns: tuple[Column, Column]) -> Column:
    return explode_metrics(
        low=(_parse_bound("temperature_min"), _parse_bound("humidity_min")),
        high=(_parse_bound("temperature_max"), _parse_bound("humidity_max")),
        **extra_columns,
    )


def _group_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    range_set = collect_set(struct("metric", "code", "low", "high"))
    return (
        ranges.where(col("code").isNotNull())
        .groupBy(*keys)
        .agg(range_set.alias("ranges"))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = octet_length(concat_ws("", *df.columns)) + _BYTES_PER_ROW
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _banded_ranges(cells: DataFrame) -> DataFrame:
    ranges = cells.select(
        col("id").alias("rule_id"), "code", "message", _metric_ranges()
    )
    bands = sequence(_band_index(col("low")), _band_index(col("high")))
    return ranges.where(col("low") < col("high")).withColumn("band", explode(bands))


def _band_index(value: Column) -> Column:
    return floor(clamp(value, *_BAND_DOMAIN) / _BAND_WIDTH)


def _matches() -> Column:
    return _in_open_interval(col("average"), col("low"), col("high"))


def _in_open_interval(average: Column, low: Column, high: Column) -> Column:
    return (low < average) & (average < high)
