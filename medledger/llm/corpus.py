"""What the corpus operations share: reading tables, cutting lineage, mapping Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.session import shared_dir

BATCH_ROWS = 1000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# White space as the corpus rules define it: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder, so a lost executor costs a reread.

    The shuffle files of the step are deleted as soon as its result is saved.  Spark otherwise keeps them until the
    JVM has collected what refers to them, which may take hours with a large heap.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # Spark reads the setting when it plans a query, so the step is planned anew under it.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def bound_batches(spark: SparkSession) -> None:
    """Let at most ``BATCH_ROWS`` rows travel to Python at once in this session: texts are long, workers are small."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def map_texts(docs: DataFrame, schema: str, make: Callable[[], Callable[[list, list[str]], dict[str, list]]],
              id_col: str = "doc_id", text_col: str = "text", rows: int = 1000) -> DataFrame:
    """Apply ``make()(ids, texts) -> columns`` to slices of at most ``rows`` documents; a null text is an empty one.

    ``make`` runs once per task, so caches that its function holds serve the whole partition.
    """
    bound_batches(docs.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                columns = apply(part.column(0).to_pylist(), part.column(1).to_pylist())
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
                del columns, part
            pa.default_memory_pool().release_unused()

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return source.mapInArrow(run, schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))
