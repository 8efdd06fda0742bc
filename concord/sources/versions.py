"""Tables that can be replaced or refreshed while people read them.

A table's folder holds the rows of every write in a folder of their own, which never changes again, and
a numbered list for every version that names the folders it consists of.  A version comes into being when
its list gets its final name, after all rows are written.  So a reader sees the old version or the new one
as a whole, and a write that breaks off leaves the old one as it was.

A new version takes over what has not changed: parts of the table (``replace_parts``), or all rows but
those of some keys (``replace_keys``).  Folders of earlier versions stay, for readers that have begun with
them.  One writer at a time may change a table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_KEY_LAYERS = 8  # refreshes by key that a reader puts together, before one write joins them


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of what lies in a folder, in order; none if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


class TableExistsError(RuntimeError):
    """A create-only write found the table already there."""


@dataclass(frozen=True)
class Piece:
    """Rows of one write; ``part`` names the part that they are, ``keys`` holds the keys they replace."""

    rows: str
    part: str | None = None
    keys: str | None = None


class VersionedTable:
    """The table in the folder ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._fs = self._folder(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _folder(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def version(self) -> int:
        """The number of the newest version, 0 without any."""
        return max((int(n) for n in names_in(self.spark, f"{self.path}/_lists") if n.isdigit()), default=0)

    def pieces(self) -> list[Piece]:
        """What the newest version consists of, in the order of writing."""
        number = self.version()
        if not number:
            return []
        stream = self._fs.open(self._folder(f"{self.path}/_lists/{number:08d}"))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [Piece(**piece) for piece in json.loads(text)]

    def read(self) -> DataFrame:
        """The rows of the newest version.  A folder of plain Parquet files is read as it is."""
        pieces = self.pieces()
        if not pieces:
            return self.spark.read.parquet(self.path)
        at = lambda p: f"{self.path}/_rows/{p}"
        rows = self.spark.read.parquet(*[at(p.rows) for p in pieces if not p.keys])
        for piece in pieces:
            if piece.keys:
                changed = self.spark.read.parquet(at(piece.keys))
                same = [rows[k].eqNullSafe(changed[k]) for k in changed.columns]
                rows = rows.join(changed, same, "left_anti").unionByName(self.spark.read.parquet(at(piece.rows)))
        return rows

    def read_parts(self, parts: set[str]) -> DataFrame | None:
        """The rows of those parts (``_part=<value>``) that the table has; None if it has none of them."""
        folders = [f"{self.path}/_rows/{p.rows}" for p in self.pieces() if p.part in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def _switch(self, pieces: list[Piece]) -> None:
        """Make these pieces the newest version, by giving their finished list its name."""
        text = json.dumps([{k: v for k, v in vars(p).items() if v is not None} for p in pieces])
        number = self.version() + 1
        draft = self._folder(f"{self.path}/_lists/draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        if not self._fs.rename(draft, self._folder(f"{self.path}/_lists/{number:08d}")):
            raise RuntimeError(f"another writer made version {number} of {self.path}")

    def _write(self, pieces, **frames: DataFrame) -> None:
        """Write frames to a new folder and switch to ``pieces(folder name)``; a broken write leaves nothing."""
        name = uuid.uuid4().hex
        try:
            for child, df in frames.items():
                writer = df.write.partitionBy("_part") if child == "parts" else df.write
                writer.option("compression", "zstd").parquet(f"{self.path}/_rows/{name}/{child}")
            self._switch(pieces(name))
        except BaseException:
            self._fs.delete(self._folder(f"{self.path}/_rows/{name}"), True)
            raise

    def replace(self, df: DataFrame) -> None:
        """Make ``df`` the whole table.  It may be built on the table's own rows."""
        self._write(lambda name: [Piece(f"{name}/rows")], rows=df)

    def create(self, df: DataFrame) -> None:
        """Make ``df`` the table; raise TableExistsError, writing nothing, if there is one."""
        if names_in(self.spark, self.path):
            raise TableExistsError(f"table at {self.path} already exists")
        self.replace(df)

    def replace_parts(self, df: DataFrame, part_col: str) -> None:
        """Replace the parts that ``df`` has rows of, a part being the rows with one value of ``part_col``."""
        def pieces(name):
            new = [Piece(f"{name}/parts/{c}", part=c) for c in names_in(self.spark, f"{self.path}/_rows/{name}/parts")
                   if c.startswith("_part=")]
            return [p for p in self.pieces() if p.part not in {n.part for n in new}] + new
        self._write(pieces, parts=df.withColumn("_part", F.col(part_col)))

    def replace_keys(self, rows: DataFrame, changed: DataFrame) -> None:
        """Replace all rows whose key is in ``changed``, a frame of the key columns, by ``rows``.

        Only these rows are written.  After ``MAX_KEY_LAYERS`` such writes the table is written whole.
        """
        self._write(lambda name: [*self.pieces(), Piece(f"{name}/rows", keys=f"{name}/keys")],
                    rows=rows, keys=changed.distinct())
        if sum(1 for p in self.pieces() if p.keys) > MAX_KEY_LAYERS:
            self.replace(self.read())


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table at ``path``: its newest version, or its plain Parquet files."""
    return VersionedTable(spark, path).read()
