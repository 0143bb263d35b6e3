"""Keep a result table current while booking rows stream in as files, one visit period at a time.

Every slot and every provider-day belongs to one visit date, and the batch jobs compute a date's rows
from that date's booking rows alone.  So a micro-batch only needs to:

1. store its rows in the booking history, in a folder of its own (a replayed batch overwrites that
   folder, so a restart neither loses nor repeats rows);
2. read the history of the visit periods that it touched, and recompute them with the batch job;
3. replace these periods in the output.

A period is a calendar month by default, which keeps files few; ``"day"`` or ``"week"`` recomputes less
per late booking where a month is large.  Rows of a period are dealt over as many tasks and files as its
size asks for, so no task ever holds a whole period or date.

Reading every earlier batch for each new one would get slower with every delivery.  So every
``compact_every`` batches the history up to there is merged into one base without repeated rows, and
later batches read that base and the few batches after it.  Superseded folders are left for the
storage's own retention rules.  Progress lives in the streaming checkpoint.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.sources import schemas
from slotwise.sources.tables import Scheduling

DATE = "appointmentdate"
PERIOD = "period"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def booking_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Booking rows read as a stream of Parquet files with the declared schema.

    ``path`` is a folder that receives booking files, or one stored file; a
    file is watched through its folder with a filter on its name, since a
    file stream always lists a folder.
    """
    reader = spark.readStream.schema(schemas.APPOINTMENT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@dataclasses.dataclass
class PeriodRecompute:
    """``foreachBatch`` function that recomputes and replaces the visit periods of each batch.

    ``compute`` maps the scheduling tables, with ``appointment`` holding the history of the touched
    periods, to the result rows, which carry ``appointmentdate``.  The history may hold a booking row
    several times, as files may deliver it again.
    """

    static: Scheduling
    history_path: str
    output_path: str
    compute: Callable[[Scheduling], DataFrame]
    columns: list[str]
    period: str = "month"
    compact_every: int = 20

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._write(self._with_period(batch), self._delta(batch_id))
        touched = [r[0] for r in self._read(spark, [self._delta(batch_id)]).select(PERIOD).distinct().collect()]
        if not touched:
            return
        history = self.read_history(spark, batch_id).where(F.col(PERIOD).isin(touched)).drop(PERIOD)
        result = self.compute(dataclasses.replace(self.static, appointment=history)).select(*self.columns)
        rows = self._with_period(result).checkpoint()
        self._write(rows, self.output_path)
        # An overwrite by period leaves periods without rows alone, so those are emptied here.
        filled = {r[0] for r in rows.select(PERIOD).distinct().collect()}
        for day in set(touched) - filled:
            if _exists(spark, f"{self.output_path}/{PERIOD}={day}"):
                result.limit(0).write.mode("overwrite").parquet(f"{self.output_path}/{PERIOD}={day}")

    def read_history(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All booking rows up to a batch, from the last base and the batches after it."""
        start = batch_id - batch_id % self.compact_every
        paths = [self._delta(i) for i in range(start, batch_id + 1)]
        return self._read(spark, self._base(spark, start) + [p for p in paths if _exists(spark, p)])

    def _base(self, spark: SparkSession, start: int) -> list[str]:
        """The folder with the merged history before batch ``start``, written when it isn't there yet."""
        path = f"{self.history_path}/base/{start}"
        if start == 0:
            return []
        if not _exists(spark, path + "/_SUCCESS"):
            self._write(self.read_history(spark, start - 1).dropDuplicates(["appointmentid"]), path)
        return [path]

    def _delta(self, batch_id: int) -> str:
        return f"{self.history_path}/batch/{batch_id}"

    def _with_period(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PERIOD, F.date_trunc(self.period, DATE).cast("date"))

    def _write(self, rows: DataFrame, path: str) -> None:
        """Replace the periods present; small ones share a task, and large ones are split over several."""
        writer = rows.hint("rebalance", PERIOD).write.mode("overwrite").partitionBy(PERIOD)
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        schema = T.StructType([*schemas.APPOINTMENT.fields, T.StructField(PERIOD, T.DateType())])
        return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(path) for path in paths])


def run_until_caught_up(
    stream: DataFrame, sink: PeriodRecompute, checkpoint: str, query_name: str | None = None
) -> None:
    """Process every file present now, then stop; a later call resumes from the checkpoint."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_output(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """The upserted table with its declared column types and order."""
    return spark.read.schema(schema).parquet(path).select(*columns)
