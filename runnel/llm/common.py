"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

FOLDS = 5

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, so that the cluster
    needs no installed copy. Its modules are then imported once per worker, caches included.

    Workers get whole texts, some of them long, so Arrow's default batch of 10,000 rows is lowered.
    """
    if spark.conf.get(ARROW_ROWS) == "10000":
        spark.conf.set(ARROW_ROWS, "1000")
    context = spark.sparkContext
    if context.applicationId not in _shipped_to:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='runnel-package-')}/{package.name}", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _shipped_to.add(context.applicationId)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Spark may inline a projected column into every place that reads it; a lambda
    argument is always computed once.
    """
    return F.transform(F.array(value), use)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the like, for a column that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), lambda w: w != "")


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model may learn from (and for null ids)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def sampled(df: DataFrame, key: Column, share: float | Column) -> DataFrame:
    """The rows whose hashed key falls below ``share``: the same rows on every run."""
    return df.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_003)) < F.lit(1_000_003) * share)
