"""Tables whose loads become visible as a whole, on storage without transactions.

Each load is written to a folder of its own, ``<table>/load=<name>/...``. A small
record then says which of them count, and readers go by the latest record. A load
that was cut off is in no record, so it can be run again; files that were merged
into larger ones stay for those still reading them. Records are numbered files,
each put in place by one rename. One process at a time may write a table.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_COLUMN = "load"
RECORDS = "_records"


@dataclass(frozen=True)
class Contents:
    """What a table consists of: each load's partition folders that count, and the last batch taken from each source.

    ``loads`` has one empty name for a load without partitions. Of the loads in ``cut`` some partitions no longer count.
    """

    number: int = 0
    loads: dict[str, list[str]] = field(default_factory=dict)
    cut: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def partitions(self) -> list[str]:
        """All partition folders, once for each load that has them."""
        return [part for parts in self.loads.values() for part in parts]


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if there is no such folder."""
    files, place = _file_system(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(place)) if is_folder(spark, path) else []


def current(spark: SparkSession, root: str) -> Contents | None:
    """What the table at ``root`` consists of, or None where nothing was published."""
    names = [name for name in folder_names(spark, f"{root}/{RECORDS}") if name.endswith(".json")] if is_folder(spark, root) else []
    if not names:
        return None
    files, place = _file_system(spark, f"{root}/{RECORDS}/{names[-1]}")
    stream = files.open(place)
    try:
        return Contents(**json.loads(bytes(stream.readAllBytes())))
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, contents: Contents) -> Contents:
    """Make ``contents``, changed from the current ones, the table's next state."""
    contents = replace(contents, number=contents.number + 1)
    folder = f"{root}/{RECORDS}"
    files, written = _file_system(spark, f"{folder}/.{uuid.uuid4().hex}")
    _, place = _file_system(spark, f"{folder}/{contents.number:012d}.json")
    stream = files.create(written)
    stream.write(json.dumps(contents.__dict__).encode())
    stream.close()
    if files.exists(place) or not files.rename(written, place):
        raise RuntimeError(f"another process has written {root}")
    return contents


def write_load(rows: DataFrame, root: str, partition_by: str | None = None) -> tuple[str, list[str]]:
    """Write rows as a load that doesn't count yet. Returns its name and its partition folders."""
    name = uuid.uuid4().hex[:16]
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(f"{root}/{LOAD_COLUMN}={name}")
    return name, [n for n in folder_names(rows.sparkSession, f"{root}/{LOAD_COLUMN}={name}") if "=" in n] if partition_by else [""]


def append(rows: DataFrame, root: str, partition_by: str | None = None, batch: tuple[str, int] | None = None) -> Contents:
    """Add rows in one step. With ``batch``, a source and the number of its batch, rows that are in already aren't added again."""
    spark = rows.sparkSession
    before = current(spark, root) or Contents()
    if batch and before.batches.get(batch[0], -1) >= batch[1]:
        return before
    name, parts = write_load(rows, root, partition_by)
    loads = {**before.loads, name: parts} if parts else before.loads
    return publish(spark, root, replace(before, loads=loads, batches={**before.batches, **dict([batch] if batch else [])}))


def overwrite(rows: DataFrame, root: str, partition_by: str | None = None) -> Contents:
    """Replace the table's rows in one step. ``rows`` may come from the table itself."""
    before = current(rows.sparkSession, root) or Contents()
    return publish(rows.sparkSession, root, Contents(before.number, dict([write_load(rows, root, partition_by)]), [], before.batches))


def read(spark: SparkSession, root: str, schema: T.StructType, partition: T.StructField | None = None, wanted: Callable[[str], bool] = lambda part: True) -> DataFrame:
    """The rows that count, with the partition column and ``load``. Only folders for which ``wanted`` holds are looked at."""
    contents = current(spark, root) or Contents()
    paths = []
    for load, parts in contents.loads.items():
        chosen = [part for part in parts if wanted(part)]
        whole = len(chosen) == len(parts) and load not in contents.cut
        paths += [f"{root}/{LOAD_COLUMN}={load}"] if whole and parts else [f"{root}/{LOAD_COLUMN}={load}/{part}" for part in chosen]
    full = T.StructType([*schema.fields, T.StructField(LOAD_COLUMN, T.StringType()), *([partition] if partition else [])])
    return spark.read.schema(full).option("basePath", root).parquet(*paths) if paths else spark.createDataFrame([], full)


def replace_partitions(rows: DataFrame | None, root: str, partition_by: str, replaced: set[str], spark: SparkSession | None = None) -> Contents:
    """Put ``rows`` in place of the partition folders ``replaced``, in one step. None only takes these out of the table."""
    spark = spark or rows.sparkSession
    before = current(spark, root) or Contents()
    left = {load: [part for part in own if part not in replaced] for load, own in before.loads.items()}
    cut = [load for load, own in left.items() if own and (load in before.cut or len(own) < len(before.loads[load]))]
    name, parts = write_load(rows, root, partition_by) if rows is not None else ("", [])
    loads = {load: own for load, own in {**left, name: parts}.items() if own}
    return publish(spark, root, replace(before, loads=loads, cut=cut))


def merge_loads(spark: SparkSession, root: str, schema: T.StructType, partition: T.StructField) -> Contents | None:
    """Bring the rows of each partition that several loads have written into files of one load, in one step.

    Rows don't change. A run that is cut off changes nothing, and a second run finds nothing to do.
    """
    before = current(spark, root)
    scattered = {part for part, times in Counter(before.partitions()).items() if times > 1} if before else set()
    if not scattered:
        return before
    rows = read(spark, root, schema, partition, scattered.__contains__).drop(LOAD_COLUMN)
    return replace_partitions(rows.hint("rebalance", partition.name), root, partition.name, scattered)
