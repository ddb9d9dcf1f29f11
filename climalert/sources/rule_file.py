"""Read and write the hand-edited CSV file of alert rules."""

from pyspark.sql import DataFrame, SparkSession

from climalert.schemas import RULE_COLUMNS
from climalert.sources import files

# Use standard CSV quoting and preserve whitespace in every field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class RuleFileError(ValueError):
    """Raised when the rule file is missing or lacks required columns."""


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the seven rule columns from a CSV file or folder as strings; empty fields are null.

    Columns are selected by name, so their order does not matter and extra columns are ignored.
    """
    if not files.exists(spark, path):
        raise RuleFileError(f"there is no rule file at {path}")
    raw_rules = spark.read.csv(
        path, multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    )
    missing_columns = [name for name in RULE_COLUMNS if name not in raw_rules.columns]
    if missing_columns:
        raise RuleFileError(f"the header of {path} lacks {', '.join(missing_columns)}")
    return raw_rules.select(*RULE_COLUMNS)


def write_rule_file(raw_rules: DataFrame, path: str) -> None:
    """Write raw rules as CSV with a header. The target folder must not already exist."""
    raw_rules.select(*RULE_COLUMNS).write.csv(path, quoteAll=True, **_CSV_OPTIONS)
