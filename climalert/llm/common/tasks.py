"""Utilities for running this package's NumPy code in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

import climalert
from climalert.llm.common.ragged import to_contiguous_array, slice_by_weight
from climalert.sources.files import make_scratch_folder, write_bytes

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 * 2**20

_MAX_CACHED_KEY_LENGTH = 64
_applications_with_package: set[str] = set()


def distribute_package(spark: SparkSession) -> None:
    """Ship climalert's source to executors once per application, so it need not be installed."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    package_dir = Path(climalert.__file__).parent
    # A package imported from an archive has already been distributed through --py-files.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        zip_path = f"{make_scratch_folder(spark, 'code')}/climalert-source.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
    _applications_with_package.add(sc.applicationId)


def text_or_empty(text: Column | str) -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(text, lit(""))


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` without splitting a text. Texts must be non-null."""
    texts = to_contiguous_array(texts)
    return (
        texts[row_slice]
        for row_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES
        )
    )


def iter_row_slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices of non-null text columns, totalling about ``SLICE_BYTES`` each."""
    sizes = sum(
        pc.binary_length(texts).cast(pa.int64()).to_numpy() for texts in columns
    )
    return (
        [texts[row_slice] for texts in columns]
        for row_slice in slice_by_weight(sizes, SLICE_BYTES)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func``, which returns one value per text, to column slices, treating null as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts))

    return task_function(apply, return_type)(text_or_empty(text))


def task_function(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated once per row, even if a downstream filter uses it."""
    distribute_package(SparkSession.active())
    return arrow_udf(func, return_type).asNondeterministic()


@lru_cache(maxsize=1)
def worker_instance[T](factory: Callable[..., T], *arguments: Hashable) -> T:
    """Build an object once per Python worker and cache it across tasks until another is needed."""
    return factory(*arguments)


class BatchCache[T]:
    """Cache of a batch function's results for up to ``capacity`` short keys.

    A few words make up most of any text, so caching avoids most expensive per-word computation.
    Frequent words tend to appear early, so a full cache evicts the newest quarter of its entries.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence[T]], capacity: int
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, T] = {}

    def __call__(self, keys: list[bytes]) -> list[T]:
        cache = self._known
        if len(cache) >= self._capacity:
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        results = list(map(cache.get, keys))
        missing_indices = [
            index for index, result in enumerate(results) if result is None
        ]
        missing_keys = [keys[index] for index in missing_indices]
        for index, key, result in zip(
            missing_indices, missing_keys, self._compute(missing_keys), strict=True
        ):
            results[index] = result
            if len(key) <= _MAX_CACHED_KEY_LENGTH:
                cache[key] = result
        return results
