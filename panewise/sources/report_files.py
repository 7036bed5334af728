"""Writing the pane report as text files and reading such folders back.

A report run writes headerless CSV lines into a folder named for the run's
start time, one file per UTC day of the windows and batch of lines, in the
order of the firing index.  Reading a folder back yields the same shape as
the ``report_lines`` table (run_dir, file_name, modified_at, line_no,
line), so every report check runs on either.

A long log leaves millions of small files.  So tasks write, list and read them
themselves, in any store that ``pyarrow.fs`` supports, and only folders of a
thousand files each are listed in one place.
"""

from __future__ import annotations

import io
import os
import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.sources.tables import REPORT_LINES_SCHEMA

# Python workers may not have this package installed; ship this module's functions with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDER_FILES = 1_000
LINES = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us", "UTC")), ("line_no", pa.int32()), ("line", pa.string())])


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):  # Spark writes file:/folder, too
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))


def write_report_text(lines: DataFrame, out_dir: str) -> None:
    """Write ``lines`` (day, batch, firing_index, line) as text, one file per
    day and batch, lines sorted by firing index.

    All lines of a (day, batch) go to one task, which writes one file for it; a
    batch is at most a fixed number of lines, so no task grows with a day.  Only
    whole files get their final names, so a task may run again.
    """
    files, root = _store(out_dir)
    if files.get_file_info(root).type != pafs.FileType.NotFound:
        raise FileExistsError(out_dir)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _store(out_dir)
        mine, made, written = os.urandom(6).hex(), set(), 0
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for (day, batch), of_file in groupby(rows, lambda r: r[:2]):
            folder = f"{root}/day={day}/{batch // FOLDER_FILES:06d}"
            if folder not in made:
                files.create_dir(folder)
                made.add(folder)
            with files.open_output_stream(f"{folder}/.{batch}-{mine}") as out:
                out.write("".join(f"{r[2]}\n" for r in of_file).encode())
            files.move(f"{folder}/.{batch}-{mine}", f"{folder}/batch={batch}.txt")
            written += 1
        yield pa.record_batch({"files": pa.array([written], pa.int64())})

    (lines.repartition("day", "batch").sortWithinPartitions("day", "batch", "firing_index")
     .select(F.col("day").cast("string"), "batch", "line").mapInArrow(write, "files long").agg(F.sum("files")).collect())


def _read_lines(spark: SparkSession, run_dir: str) -> DataFrame:
    """(path, modified_at, line_no, line) of the text files under a folder."""
    files, root = _store(run_dir)
    tops = files.get_file_info(pafs.FileSelector(root))
    parts = [p.path for top in tops for p in (files.get_file_info(pafs.FileSelector(top.path)) if top.type == pafs.FileType.Directory else [top])]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _store(run_dir)
        for part in (p for b in batches for p in b.column(0).to_pylist()):
            info = files.get_file_info(part)
            found = files.get_file_info(pafs.FileSelector(part, recursive=True)) if info.type == pafs.FileType.Directory else [info]
            for f in found:
                if f.is_file and not f.base_name.startswith((".", "_")):
                    with files.open_input_stream(f.path) as raw:
                        lines = [x.removesuffix("\n") for x in io.StringIO(raw.read().decode(), newline=None)]
                    n = len(lines)
                    yield pa.record_batch([pa.array([f.path] * n, pa.string()), pa.array([f.mtime] * n, LINES.field(1).type),
                                           pa.array(range(1, n + 1), pa.int32()), pa.array(lines, pa.string())], schema=LINES)

    folders = spark.createDataFrame([(p,) for p in parts], "path string").repartition(max(1, len(parts)))
    return folders.mapInArrow(read, "path string, modified_at timestamp, line_no int, line string")


def read_report_text(spark: SparkSession, run_dir: str) -> DataFrame:
    """Lines of the text files under one run folder, numbered per file, in
    the ``report_lines`` shape."""
    out = _read_lines(spark, run_dir).select(
        F.lit(run_dir).alias("run_dir"), F.substring_index("path", "/", -3).alias("file_name"), "modified_at", "line_no", "line")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_LINES_SCHEMA.fields])


def written_batches(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per day and batch of a run folder: its files, their lines, and the first
    and the last line by firing index."""
    fired = F.split_part("line", F.lit(","), F.lit(1)).cast("long")
    of_file = _read_lines(spark, run_dir).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct(fired.alias("at"), "line")).alias("first"), F.max(F.struct(fired.alias("at"), "line")).alias("last"))
    day, batch = F.regexp_extract("path", r"/day=([^/]+)/", 1).cast("date"), F.regexp_extract("path", r"/batch=(\d+)[^/]*$", 1).cast("int")
    return of_file.groupBy(day.alias("day"), batch.alias("batch")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.min("first").getField("line").alias("first_line"),
        F.max("last").getField("line").alias("last_line"))
