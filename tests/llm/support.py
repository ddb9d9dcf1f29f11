"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from climalert.sources.snapshot import table_path
from tests.support.building import create_df

_SYLLABLES = "ba ko mi tu ren sol da ve lo nis gar pe fu ché wä tion".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words\n",
    "a b   c\u0085 d\x00e ÄÖ äö İ ß",
    "换气 系统。😀😀 x²",
    "it's <|endoftext|> </s> <0x41> ▁ a ▁b",
    "end.\n\nNext,\nline.\n x" + " " * 40 + "y",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block component_id count detections digest hash id ids key label leaves length n_dropped "
    "n_lines offset payload rank root row score size vector weight _salt"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        return word + rng.choice([" "] * 12 + [", ", ". ", ".\n"])

    return "".join(generate_word() for _ in range(n_words)).capitalize().rstrip()


def make_near_duplicate(text: str, seed: int, n_changes: int) -> str:
    """Return a near duplicate of ``text`` with ``n_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"changed{rng.randrange(4)}"
    return " ".join(words)


def create_df_with_conflicting_columns(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from tuples, with extra columns to expose name collisions."""
    return add_conflicting_columns(create_df(spark, rows, schema).repartition(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMN_NAMES`` with the literal value ``extra``."""
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, lit("extra")))


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the ``documents`` and ``pages`` tables in a corpus folder."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    """Return the set of word n-grams in a text."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(
    texts: list, percent: int = 75, width: int = 5
) -> list[tuple[int, int, int, int]]:
    """Return the indices, intersection size and union size of each similar pair, by brute force."""
    shingles = [get_shingles(text, width) for text in texts]
    overlapping_pairs = (
        (i, j, intersection, len(shingles[i]) + len(shingles[j]) - intersection)
        for i, j in combinations(range(len(shingles)), 2)
        if (intersection := len(shingles[i] & shingles[j]))
    )
    return [pair for pair in overlapping_pairs if 100 * pair[2] >= percent * pair[3]]


def find_components_brute_force(
    rows: list[tuple], percent: int = 75, width: int = 5
) -> list[tuple]:
    """Find connected components and return ``(doc_id, n_shingles, component_id)`` for each row."""
    labels = list(range(len(rows)))
    for i, j, *_ in find_similar_pairs([text for _, text in rows], percent, width):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(get_shingles(text, width)), min(ids_by_label[label], default=None))
        for (doc_id, text), label in zip(rows, labels)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build ``(doc_id, text)`` rows for deduplication tests.

    Includes exact duplicates, near duplicates around the threshold, a long transitive chain,
    shared passages and edge cases.
    """
    base_text = generate_text(1, 120)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text] * 30,
        *(make_near_duplicate(base_text, seed, 1 + seed % 5) for seed in range(70)),
        *(" ".join(vocabulary[start : start + 60]) for start in range(0, 300, 6)),
        *(f"{passage} {generate_text(100 + seed, seed)}" for seed in range(1, 40)),
        *(generate_text(200 + seed, 50) for seed in range(20)),
        long_text,
        f"{generate_text(4, 3000)} {long_text[20_000:]}",
        f"{long_text[:150_000]} {generate_text(5, 30_000)}",
        "a b c d e f g",
        "A B\tC d e f g h",
        "ONE",
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    duplicate_and_null_id_rows = [
        (ids[20], base_text),
        (ids[21], "other text"),
        (None, base_text),
        (None, "alone"),
    ]
    return [*zip(ids, texts), *duplicate_and_null_id_rows]
