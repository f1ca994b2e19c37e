"""The seven-table filing warehouse on Parquet, and the loads that fill it.

Layout under ``root``::

    <table>/write_id=<token>/part-*.parquet          market ... report
    report_item/write_id=<token>/year=<y>/part-*.parquet
    _loaded_files/write_id=<token>/part-*.parquet    source files a load read
    _problem_lines/write_id=<token>/part-*.parquet   lines a load set aside, amounts it could not read
    _loads/marker=<n>/part-*.parquet                 commit marker of the n-th load, and of those written with it
    _writing/<token>/...                             what a load is still writing

Every load writes its new rows under a fresh ``load_id`` token, dimensions first
(independent ones as concurrent Spark jobs), then reports, then items, then the names of the files it read (in parallel, as
many files as the writing tasks make), and finally a commit marker: one small
file with each table's largest id, moved into place in one step. Readers
only see loads that have a marker, so a load that stops part way leaves nothing
visible and a restart simply runs it again under a new token. Rows already stored never change: a natural key
that is stored keeps its row and id, and new rows continue the numbering.

Loads are numbered without gaps, and a number is taken only once. Loads may therefore run
at the same time: one that finds the number after the state it began with taken has been
overtaken, and writes its rows again on top of what the other load stored.

Landing batches that wait together are written in one pass, since arrival order tells which
batch brings a row. Each is still a load of its own, with its own number and token, which its rows
name in ``load_id``. They share folders and a marker, so that the number of files, and the time to
list them, follows the data and not the number of batches.

Three things take rows out of sight, each in one step with a marker. Compaction writes all
visible rows again and names the loads it merged. A file that is delivered again hides its
earlier items (``_hidden_items``). A roll-back names the loads it undoes. All leave the old
files where they are, so a reader that has begun is not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.operators import normalize as N
from ledgerloom.operators.ids import LINE_BITS, arrival, number_files
from ledgerloom.schema import DEFAULT_DIRECTORIES, FIELD_COLUMNS, REQUIRED_FIELDS, TABLE_SCHEMAS, TABLES
from ledgerloom.session import list_dir, path_exists, publish, publish_all, stored
from ledgerloom.sources.landing import archive_scan, clean_all_lines, last_deliveries, missing_fields

LOADS = "_loads"
#: Where loads write, each in a folder of its own, before they move the result into place.
WRITING = "_writing"
LOADED_FILES = "_loaded_files"
PROBLEM_LINES = "_problem_lines"
#: Items that no longer count: all that a load stored for a file (hidden_load, source_file).
HIDDEN = "_hidden_items"
#: The delivery that took the place of a file's first one.
REPLACED = "_replaced_files"
REPLACED_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("delivery_id", LongType()), StructField("load_id", StringType())]
)
PROBLEM_LINES_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("batch_no", LongType()),
        StructField("problem", StringType()),
        StructField("text", StringType()),
        StructField("load_id", StringType()),
    ]
)
#: Where a problem line stood.
PLACE = ("source_file", "line_no", "batch_no")
#: Partition of the empty file that keeps a table's columns and types while it has no rows.
DEFINITION = "write_id=none"
LOADED_FILES_SCHEMA = StructType([StructField("source_file", StringType()), StructField("load_id", StringType())])
LOAD_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("name", StringType()),
        StructField("value", LongType()),
        StructField("load_id", StringType()),
        StructField("sequence", LongType()),
    ]
)


HIDDEN_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("hidden_load", StringType()), StructField("load_id", StringType())]
)


class LoadRefused(ValueError):
    """A batch lacks a required value; nothing was written."""


class Overtaken(RuntimeError):
    """Another load finished since this one read the state of the warehouse; nothing was committed."""


class State(NamedTuple):
    """What a load builds on."""

    loads: list[str]
    """Tokens of finished loads that are not undone."""
    current: list[str]
    """Those of them whose rows are not merged into later ones."""
    top: dict[str, int]
    """Largest stored id per table."""
    version: int
    """Number of the last commit marker."""


def _partition_columns(table: str) -> list[str]:
    return {"report_item": ["write_id", "year"], LOADS: ["marker"]}.get(table, ["write_id"])


def _stored_schema(table: str) -> StructType:
    return StructType(TABLE_SCHEMAS[table].fields + [StructField("load_id", StringType())])


def _new_token() -> str:
    return f"load-{uuid.uuid4().hex}"


def _batch_token(token: str, batch_no: int | str) -> str:
    """Token of the load of one batch among those written together under ``token``."""
    return f"{token}.{batch_no}"


def _folders(loads: Sequence[str]) -> set[str]:
    """write_id of the folders that hold the rows of these loads."""
    return {load.partition(".")[0] for load in loads}


def _among(column: str, tokens: Iterable[str]) -> Column:
    """Whether a column holds one of these tokens; SQL text needs one call into the JVM however many there are."""
    listed = ", ".join(f"'{t}'" for t in tokens)
    return F.expr(f"{column} IN ({listed})") if listed else F.lit(False)


class Warehouse:
    """A filing warehouse stored as Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----------------------------------------------------------------- storage
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _has_data(self, table: str) -> bool:
        return any(not n.startswith(("_", ".")) for n in list_dir(self.spark, self.path(table)))

    def _read_raw(self, table: str, schema: StructType, loads: Sequence[str] | None = None) -> DataFrame:
        """All that is stored of a table, or what these loads stored; other folders are not opened then."""
        if not self._has_data(table):
            return self.spark.createDataFrame([], schema)
        if loads is None:
            return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())
        placed = StructType([*schema.fields, StructField("write_id", StringType())])
        rows = self.spark.read.schema(placed).parquet(self.path(table))
        return rows.where(_among("write_id", _folders(loads)) & _among("load_id", loads)).select(*schema.fieldNames())

    def load_record(self) -> DataFrame:
        """Commit markers of all finished loads that are not undone: (kind, name, value, load_id, sequence)."""
        marks = self._read_raw(LOADS, LOAD_SCHEMA)
        undone = marks.where("kind = 'undone'").select(F.col("name").alias("load_id"))
        return marks.join(undone, "load_id", "left_anti").select(*LOAD_SCHEMA.fieldNames())

    def committed_loads(self) -> list[str]:
        """Tokens of finished loads; one per load, so the list stays small."""
        return [r[0] for r in self.load_record().select("load_id").distinct().collect()]

    def state(self) -> State:
        """The finished loads and largest ids; a few rows per load, so the result stays small."""
        marks = self._read_raw(LOADS, LOAD_SCHEMA).where(F.col("kind").isin("commit", "max_id", "merged", "undone"))
        rows = marks.groupBy("load_id", "kind", "name").agg(F.max("value").alias("m"), F.max("sequence").alias("sequence")).collect()
        version = max((r["sequence"] for r in rows), default=0)
        undone = {r["name"] for r in rows if r["kind"] == "undone"}
        rows = [r for r in rows if r["load_id"] not in undone]
        loads = sorted({r["load_id"] for r in rows})
        merged = {r["name"] for r in rows if r["kind"] == "merged"}
        top: dict[str, int] = {t: 0 for t in TABLES}
        for r in rows:
            if r["kind"] == "max_id" and r["m"] is not None:
                top[r["name"]] = max(top[r["name"]], int(r["m"]))
        return State(loads, [t for t in loads if t not in merged], top, version)

    def _rows(self, table: str, current: list[str]) -> DataFrame:
        """Rows of these loads that are not hidden, with the load that brought them."""
        df = self._read_raw(table, _stored_schema(table), current)
        if table == "report_item" and self._has_data(HIDDEN):
            hidden = self._read_raw(HIDDEN, HIDDEN_SCHEMA).join(self.load_record().select("load_id").distinct(), "load_id", "left_semi")
            hidden = hidden.select("source_file", F.col("hidden_load").alias("load_id"))
            df = df.join(hidden, ["source_file", "load_id"], "left_anti")
        return df

    def read(self, table: str, pending: Sequence[str] = (), current: list[str] | None = None) -> DataFrame:
        """Rows of finished loads, plus those of the loads ``pending`` while they run.

        ``current`` may pass the tokens of the loads to read when the caller has them.
        """
        visible = [*(self.state().current if current is None else current), *pending]
        return self._rows(table, visible).select(*TABLE_SCHEMAS[table].fieldNames())

    def tables(self) -> dict[str, DataFrame]:
        current = self.state().current
        return {t: self.read(t, current=current) for t in TABLES}

    def loaded_files(self, committed: list[str] | None = None) -> DataFrame:
        """source_file of every file a finished load read."""
        visible = self.committed_loads() if committed is None else committed
        return self._read_raw(LOADED_FILES, LOADED_FILES_SCHEMA, visible).select("source_file")

    def problem_lines(self) -> DataFrame:
        """Lines that finished loads set aside as short, and amounts they could not read."""
        kept = self._read_raw(PROBLEM_LINES, PROBLEM_LINES_SCHEMA)
        return kept.join(self.load_record().select("load_id").distinct(), "load_id", "left_semi").drop("load_id")

    def history(self) -> DataFrame:
        """One row per finished load that read files: its number, files, and rows added to each table."""
        record = self.load_record()

        def figure(kind: str, name: str) -> Column:
            return F.coalesce(F.max(F.when((F.col("kind") == kind) & (F.col("name") == name), F.col("value"))), F.lit(0))

        loads = record.groupBy("load_id").agg(
            F.max("sequence").alias("_sequence"),
            figure("files", "files").alias("files"),
            *[figure("rows", t).alias(f"{t}_rows") for t in TABLES],
        )
        # One row per load: the record stays small however much the loads hold.
        number = F.row_number().over(Window.orderBy("_sequence")).cast("long")
        return loads.where("files > 0").withColumn("load_id", number).drop("_sequence")

    def register_views(self) -> None:
        """Make each table readable by its name in SQL, from any session that shares this one's catalog.

        The views look up the finished loads whenever they are read, so they need no renewal.
        """
        loads, hidden = (f"parquet.`{self.path(t)}`" for t in (LOADS, HIDDEN))
        for t in TABLES:
            out_of_sight = ""
            if t == "report_item":
                out_of_sight = f"""
                  AND NOT EXISTS (
                    SELECT 1 FROM {hidden} h JOIN marks c ON c.load_id = h.load_id AND c.kind = 'commit'
                    WHERE h.source_file = r.source_file AND h.hidden_load = r.load_id)"""
            self.spark.sql(f"""
                CREATE OR REPLACE VIEW {t} AS
                WITH marks AS (
                  SELECT * FROM {loads} m
                  WHERE NOT EXISTS (SELECT 1 FROM {loads} u WHERE u.name = m.load_id AND u.kind = 'undone'))
                SELECT {", ".join(TABLE_SCHEMAS[t].fieldNames())} FROM parquet.`{self.path(t)}` r
                WHERE EXISTS (SELECT 1 FROM marks c WHERE c.load_id = r.load_id AND c.kind = 'commit')
                  AND NOT EXISTS (SELECT 1 FROM marks m WHERE m.name = r.load_id AND m.kind = 'merged'){out_of_sight}""")

    def _put(self, table: str, rows: DataFrame, token: str) -> None:
        """Add rows to a table, in a folder of their own; no rows leave none.

        They belong to the load ``token``, unless they name their own in load_id.
        """
        place = f"{self.path(WRITING)}/{token}/{table}"
        if "load_id" not in rows.columns:
            rows = rows.withColumn("load_id", F.lit(token))
        rows.withColumn("write_id", F.lit(token)).write.partitionBy(*_partition_columns(table)).parquet(place)
        publish_all(self.spark, place, self.path(table))

    def _append(self, table: str, rows: DataFrame, token: str) -> tuple[int, int | None]:
        """Append rows under the load's token; returns (rows written, largest id).

        The two figures are observed while the write runs, so they cost no extra job.
        """
        cols = TABLE_SCHEMAS[table].fieldNames()
        seen = Observation()
        out = rows.select(*cols, *[c for c in ("load_id",) if c in rows.columns])
        folders = [c for c in _partition_columns(table) if c in out.columns]
        if folders:
            # Rows of a folder meet before they are written, so the number of files follows the data, not the tasks.
            out = out.hint("rebalance", *folders)
        out = out.observe(seen, F.count(F.lit(1)).alias("n"), F.max("id").alias("m"))
        self._put(table, out, token)
        metrics = seen.get
        return int(metrics["n"]), metrics["m"]

    def _commit(
        self,
        token: str,
        version: int,
        files: DataFrame | None = None,
        written: dict[str, tuple[int, int | None]] | None = None,
        n_files: int = 0,
        merged: Sequence[str] = (),
        undone: Sequence[str] = (),
    ) -> None:
        """Record the load's files, then move its marker into place right after number ``version``.

        Raises Overtaken if another load has taken that place; the rows then stay invisible.
        """
        if files is not None:
            self._put(LOADED_FILES, files.select("source_file"), token)
        written = written or {}
        marks = self._marks(n_files, written if not merged else {t: (None, m) for t, (_, m) in written.items()})
        marks += [("merged", m, 1) for m in merged] + [("undone", u, 1) for u in undone]
        if not self._publish_marks(token, version, [(token, marks)]):
            raise Overtaken(f"load number {version + 1} was taken by another load")

    @staticmethod
    def _marks(n_files: int, written: dict[str, tuple[int | None, int | None]]) -> list[tuple[str, str, int]]:
        """What a marker says of a load: its files, and the rows and largest id of each table."""
        marks = [("commit", "load", 1), ("files", "files", n_files)]
        marks += [("max_id", t, int(m)) for t, (_, m) in written.items() if m is not None]
        return marks + [("rows", t, n) for t, (n, _) in written.items() if n is not None]

    def _publish_marks(self, token: str, version: int, loads: Sequence[tuple[str, list[tuple[str, str, int]]]]) -> bool:
        """Commit loads in one step, numbered from the one after ``version``.

        Returns False if another load has taken that number; their rows then stay invisible.
        """
        rows = [(*mark, load, n) for n, (load, marks) in enumerate(loads, start=version + 1) for mark in marks]
        ready = f"{self.path(WRITING)}/{token}/{LOADS}-{uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, LOAD_SCHEMA).coalesce(1).write.parquet(ready)
        return publish(self.spark, ready, f"{self.path(LOADS)}/marker={version + 1}")

    # ------------------------------------------------------------- lifecycle
    def create(self) -> None:
        """Create the tables that are absent, empty, and make all seven readable by name in SQL.

        A file without rows keeps each table's columns and types in the table itself.
        """
        records = {LOADS: LOAD_SCHEMA, HIDDEN: HIDDEN_SCHEMA}
        for t, schema in {t: _stored_schema(t) for t in TABLES}.items() | records.items():
            parts = _partition_columns(t)
            folder = {"report_item": f"{DEFINITION}/year=0", LOADS: "marker=0"}.get(t, DEFINITION)
            if not path_exists(self.spark, f"{self.path(t)}/{folder}"):
                columns = [f for f in schema.fields if f.name not in parts]
                self.spark.createDataFrame([], StructType(columns)).write.parquet(f"{self.path(t)}/{folder}")
        self.register_views()

    def _data_files(self, table: str, current: list[str]) -> int:
        """How many data files a read of the whole table opens."""
        stored_files, folders = self._read_raw(table, _stored_schema(table)).inputFiles(), _folders(current)
        return sum(f.rpartition("/write_id=")[2].partition("/")[0] in folders for f in stored_files)

    def compact(self) -> DataFrame:
        """Merge the files that many loads have left, without changing any row.

        All visible rows are written again as one load, whose marker names the loads it merged;
        so readers see the old files until it appears, and the new ones from then on. Loads that
        finish meanwhile stay as they are; if one of them took rows out of sight, the merge is
        done anew. The records of files, loads and problem lines are kept.
        Returns (table_name, row_count, files_before, files_after).
        """
        began = self.state()
        current = began.current
        token = _new_token()
        before = {t: self._data_files(t, current) for t in TABLES}
        written = {t: self._append(t, self.read(t, current=current).hint("rebalance"), token) for t in TABLES}
        version = began.version
        while True:
            try:
                self._commit(token, version, written=written, merged=current)
                break
            except Overtaken:
                now = self.state()
                if not self._only_added(began, now):
                    return self.compact()
                version = now.version
        rows = [(t, written[t][0], before[t], self._data_files(t, [token])) for t in TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint, files_before bigint, files_after bigint")

    def _only_added(self, before: State, now: State) -> bool:
        """Whether the loads finished since ``before`` left all rows in sight that it shows."""
        new = [t for t in now.loads if t not in set(before.loads)]
        hidden = self._read_raw(HIDDEN, HIDDEN_SCHEMA).where(F.col("load_id").isin(*new) if new else F.lit(False))
        return set(before.current) <= set(now.current) and hidden.isEmpty()

    def roll_back(self, keep: int) -> DataFrame:
        """Undo every load after number ``keep`` of ``history()``, in all tables at once.

        Rows, files and problem lines of those loads vanish with one marker, and what they had
        merged or hidden is in sight again. Ids continue from what is left, so loading the same
        batches again gives the same tables. Returns (table_name, row_count).
        """
        if keep < 0:
            raise ValueError("the number of loads to keep must not be negative")
        while True:
            version = self.state().version
            marks = self.load_record().groupBy("load_id").agg(
                F.max("sequence").alias("sequence"),
                F.max(F.when(F.col("kind") == "files", F.col("value"))).alias("files"),
                F.max(F.col("kind") == "undone").alias("roll_back"),
            )
            done = marks.orderBy("sequence").collect()  # one row per load
            numbered = [r["sequence"] for r in done if r["files"]]
            if keep >= len(numbered):
                return self.row_counts()
            undone = [r["load_id"] for r in done if r["sequence"] >= numbered[keep] and not r["roll_back"]]
            try:
                self._commit(_new_token(), version, undone=undone)
                return self.row_counts()
            except Overtaken:
                continue

    def truncate(self) -> DataFrame:
        """Delete every row, facts before dimensions, keeping the table schemas.

        Unlike loads, it must not run beside another writer, since it removes files.

        The commit markers go first, which hides all rows at once; the tables and the
        record of loaded files are then emptied one by one. Returns (table_name,
        row_count) read back afterwards.
        """
        emptied = {LOADS: LOAD_SCHEMA, **{t: _stored_schema(t) for t in reversed(TABLES)}}
        emptied |= {LOADED_FILES: LOADED_FILES_SCHEMA, HIDDEN: HIDDEN_SCHEMA, PROBLEM_LINES: PROBLEM_LINES_SCHEMA}
        for t, schema in emptied.items():
            parts = _partition_columns(t)
            folders = [StructField(c, StringType()) for c in parts if c not in schema.fieldNames()]
            nothing = self.spark.createDataFrame([], StructType([*schema.fields, *folders]))
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(self.path(t))
        self.create()
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        counts = [(t, rows.count()) for t, rows in self.tables().items()]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")

    def append_tables(self, tables: dict[str, DataFrame], files: DataFrame | None = None) -> DataFrame:
        """Store ready-made rows for some tables as one committed load (used by migrations).

        Their ids are fixed, so the load is given up (Overtaken) if another one finishes meanwhile.
        """
        token, version = _new_token(), self.state().version
        names = [t for t in TABLES if t in tables]
        written = {t: self._append(t, tables[t], token) for t in names}
        empty_files = self.spark.createDataFrame([], "source_file string")
        self._commit(token, version, files if files is not None else empty_files, written)
        return self.spark.createDataFrame([(t, written[t][0]) for t in names], "table_name string, rows_added bigint")

    # ------------------------------------------------------------------ loads
    def ingest(
        self,
        files: DataFrame,
        lines: DataFrame,
        directories: Sequence[str] = DEFAULT_DIRECTORIES,
        deliveries: DataFrame | None = None,
        after_write: Callable[[str], None] | None = None,
        set_aside: bool = False,
        late_lines: bool = False,
    ) -> DataFrame:
        """Load the selected files not loaded yet; returns (table_name, rows_added).

        With ``late_lines`` files that are loaded are looked at again, and lines of theirs that
        have landed since are added; a replaced file stays as it is.

        A line that lacks a required value stops the load before it writes anything; with
        ``set_aside`` it is kept among the problem lines instead, and the others are loaded.

        ``deliveries`` (delivery_id) optionally restricts the load to some deliveries,
        such as one landing batch. Files are selected by the directory and name rules
        over all of ``files`` so that a redelivery is never loaded twice.
        ``after_write`` is called with each table name once its rows are written.
        Other loads may run at the same time. If one finishes first, the rows of this load are
        written again on top of it, without files that the other has loaded.
        """
        spark = self.spark
        scan = archive_scan(files, directories)
        if deliveries is not None:
            scan = scan.join(deliveries.select("delivery_id").distinct(), "delivery_id", "left_semi")
        state = self.state()
        # What a load reads is stored once in the shared folder: lost executors cost no rework, and plans stay small.
        loaded = self.loaded_files(state.loads).distinct()
        if late_lines:
            scan = scan.join(loaded.withColumn("known", F.lit(True)), "source_file", "left").fillna(False, "known")
            scan = scan.join(self._replaced().select("source_file").distinct(), "source_file", "left_anti")
        else:
            scan = scan.join(loaded, "source_file", "left_anti").withColumn("known", F.lit(False))
        todo = stored(number_files(scan), "load-files")
        summary = todo.agg(
            F.count(F.lit(1)).alias("n"),
            F.first(F.when(F.col("year").isNull(), F.col("source_file")), ignorenulls=True).alias("bad"),
            F.min("delivery_id").alias("first"),
            F.max("delivery_id").alias("last"),
            F.count_if("known").alias("known"),
        ).first()
        n_files = summary["n"]
        if n_files == 0:
            return spark.createDataFrame([(t, 0) for t in TABLES], "table_name string, rows_added bigint")
        if summary["bad"] is not None:
            raise LoadRefused(f"file name does not start with a business year: {summary['bad']}")
        # A load of a few deliveries skips the parts of the lines table that hold none of them.
        near = lines.where(F.col("delivery_id").between(summary["first"], summary["last"]))
        if not summary["known"]:
            return self._ingest_files(todo, near, state, n_files, after_write, set_aside)
        near = stored(self._not_stored(near, todo, state), "load-late-lines")
        if summary["known"] == n_files and near.isEmpty():
            return spark.createDataFrame([(t, 0) for t in TABLES], "table_name string, rows_added bigint")
        try:
            return self._ingest_files(todo, near, state, n_files, after_write, set_aside, late_lines=True)
        except Overtaken:
            return self.ingest(files, lines, directories, deliveries, after_write, set_aside, late_lines)

    def _not_stored(self, lines: DataFrame, todo: DataFrame, state: State) -> DataFrame:
        """Lines of these files that are neither among the items nor among the lines set aside."""
        known = todo.where("known").select("source_file", "delivery_id")
        items = self.read("report_item", current=state.current).select("source_file", "line_no")
        aside = self.problem_lines().where("problem <> 'amount_reject'").select("source_file", "line_no")
        seen = items.union(aside).join(known, "source_file").select("delivery_id", "line_no")
        own = lines.join(todo.select("delivery_id"), "delivery_id", "left_semi")
        return own.join(seen, ["delivery_id", "line_no"], "left_anti")

    def _replaced(self) -> DataFrame:
        """(source_file, delivery_id) of deliveries that took the place of a file's first one."""
        kept = self._read_raw(REPLACED, REPLACED_SCHEMA)
        return kept.join(self.load_record().select("load_id").distinct(), "load_id", "left_semi").select("source_file", "delivery_id")

    @staticmethod
    def check_staging(staging: DataFrame) -> int:
        """Count the lines that ``naming_lines`` stand for, refusing the batch first if a required value is missing."""
        missing_any = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in REQUIRED_FIELDS])
        first_bad = F.when(missing_any, F.struct("source_file", "line_no", *REQUIRED_FIELDS))
        summary = staging.agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("n"), F.first(first_bad, ignorenulls=True).alias("bad")
        ).first()
        bad = summary["bad"]
        if bad is not None:
            field = next(c for c in REQUIRED_FIELDS if bad[c] is None)
            raise LoadRefused(f"{bad['source_file']} line {bad['line_no']}: required field {field} is missing")
        return int(summary["n"])

    def _ingest_files(
        self,
        todo: DataFrame,
        lines: DataFrame,
        state: State,
        n_files: int,
        after_write: Callable[[str], None] | None = None,
        set_aside: bool = False,
        replacing: bool = False,
        late_lines: bool = False,
    ) -> DataFrame:
        """Clean the files' lines once, then store them; again if another load finishes first."""
        short, staged = self._stage(todo, lines)
        while True:
            try:
                return self._store_lines(todo, short, staged, state, n_files, after_write, set_aside, replacing)
            except Overtaken:
                if replacing or late_lines:
                    raise  # what these loads read depends on what is stored
                state = self.state()
                left = todo.join(self.loaded_files(state.loads), "source_file", "left_anti")
                todo = stored(left, "load-files")
                n_files = todo.count()
                if not n_files:
                    return self.spark.createDataFrame([(t, 0) for t in TABLES], "table_name string, rows_added bigint")
                short = short.join(todo.select("source_file"), "source_file", "left_semi")
                staged = stored(staged.join(todo.select("source_file"), "source_file", "left_semi"), "load-staging")

    @staticmethod
    def _stage(todo: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The files' short lines with their raw text, and the others with all fields cleaned, stored for the load.

        Both come from one pass over ``lines``, which may be slow to read.
        """
        raw = lines.join(todo.select("delivery_id", "source_file", "dir_rank", "year", "batch_no", "file_seq"), "delivery_id")
        raw = raw.withColumn("short_text", F.when(F.col("amount").isNull(), F.concat_ws("\t", *FIELD_COLUMNS)))
        staging = clean_all_lines(raw, keep=["file_seq", "short_text"]).withColumn("arrival", arrival("file_seq", "line_no"))
        unread = F.when(F.col("amount").isNull(), F.col("amount_text"))
        staged = stored(staging.withColumn("amount_text", unread).drop("file_seq"), "load-staging")
        short = staged.where("short_text IS NOT NULL").select(*PLACE, "short_text")
        return short, staged.where("short_text IS NULL").drop("short_text")

    def _store_lines(
        self,
        todo: DataFrame,
        short: DataFrame,
        staged: DataFrame,
        state: State,
        n_files: int,
        after_write: Callable[[str], None] | None,
        set_aside: bool,
        replacing: bool,
    ) -> DataFrame:
        """Write the staged lines and the rows they need on top of ``state``, and commit them."""
        staging = staged.where(missing_fields() == "") if set_aside else staged
        token = _new_token()
        names = stored(N.naming_lines(staging), "load-names")
        written = self._write_tables(names, staging, state, token, after_write=after_write)
        lacking = missing_fields()
        aside = staged.where(lacking != "").select(*PLACE, F.lit("missing_fields").alias("problem"), lacking.alias("text"))
        self._put(PROBLEM_LINES, self._problems(short, staging).union(aside), token)
        if replacing:
            self._put(REPLACED, todo.select("source_file", "delivery_id"), token)
            held = self._rows("report_item", state.current).join(todo.select("source_file"), "source_file", "left_semi")
            self._put(HIDDEN, held.select("source_file", F.col("load_id").alias("hidden_load")).distinct(), token)
        self._commit(token, state.version, todo.where("NOT known"), written, n_files)
        return self.spark.createDataFrame([(t, written[t][0]) for t in TABLES], "table_name string, rows_added bigint")

    def _write_tables(
        self,
        names: DataFrame,
        staging: DataFrame,
        state: State,
        token: str,
        loads: Sequence[str] = (),
        with_load: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        after_write: Callable[[str], None] | None = None,
    ) -> dict[str, tuple[int, int | None]]:
        """Write the rows that staged lines add to the seven tables; returns (rows, largest id) of each.

        They belong to the load ``token``, or to one of ``loads`` that ``with_load`` names for each row.
        """
        current, start = state.current, state.top
        n_lines = self.check_staging(names)
        present = {t: self.read(t, current=current) for t in TABLES[:-1]}
        written: dict[str, tuple[int, int | None]] = {}

        def write(table: str, rows: DataFrame) -> DataFrame | None:
            written[table] = self._append(table, with_load(rows), token)
            if after_write is not None:
                after_write(table)
            return self.read(table, pending=loads or [token], current=current) if table in present else None

        def together(*steps):
            """Run independent table writes as concurrent Spark jobs, in table order."""
            with ThreadPoolExecutor(max_workers=len(steps)) as pool:
                futures = [pool.submit(write, t, rows) for t, rows in steps]
                return [f.result() for f in futures]

        markets, sectors, types = together(
            ("market", N.new_markets(names, present["market"], start["market"])),
            ("sector", N.new_sectors(names, present["sector"], start["sector"])),
            ("report_type", N.new_report_types(names, present["report_type"], start["report_type"])),
        )
        corps = write("corporation", N.new_corporations(names, sectors, present["corporation"], start["corporation"]))
        line_keys = stored(N.line_report_keys(names, corps, types), "load-keys")
        _, reports = together(
            (
                "stock_code",
                N.new_stock_codes(names, markets, sectors, corps, present["stock_code"], start["stock_code"]),
            ),
            ("report", N.new_reports(line_keys, present["report"], start["report"])),
        )
        write("report_item", N.new_items(staging, line_keys, reports, start["report_item"]))
        if written["report_item"][0] != n_lines:
            raise RuntimeError(f"{n_lines} lines were staged but {written['report_item'][0]} items written; nothing is committed")
        return written

    @staticmethod
    def _problems(short: DataFrame, staging: DataFrame) -> DataFrame:
        """Short lines with their raw text, and amounts that can't be read."""
        short = short.select(*PLACE, F.lit("short_line").alias("problem"), F.col("short_text").alias("text"))
        unread = staging.where(F.col("amount_text").isNotNull()).select(*PLACE, F.lit("amount_reject").alias("problem"), F.col("amount_text").alias("text"))
        return short.union(unread)

    def replace_files(self, files: DataFrame, lines: DataFrame, directories: Sequence[str] = DEFAULT_DIRECTORIES) -> DataFrame:
        """Put the last delivery of each loaded file in place of the one that is stored.

        Only files with several deliveries are read. Their new items appear and their old ones
        vanish with the load's marker; other items and all rows of the other tables stay, and
        missing ones are added. Lines without a required value are set aside. A file whose last
        delivery is already stored is left alone, so a second run changes nothing. Returns
        (table_name, rows_added).
        """
        last = last_deliveries(files, directories)
        while True:
            state = self.state()
            due = last.join(self.loaded_files(state.loads).distinct(), "source_file", "left_semi").join(
                self._replaced(), ["source_file", "delivery_id"], "left_anti"
            )
            todo = stored(number_files(due.withColumn("known", F.lit(False))), "load-files")
            n_files = todo.count()
            if not n_files:
                return self.spark.createDataFrame([(t, 0) for t in TABLES], "table_name string, rows_added bigint")
            try:
                return self._ingest_files(todo, lines, state, n_files, set_aside=True, replacing=True)
            except Overtaken:
                continue

    def ingest_batches(self, files: DataFrame, lines: DataFrame, directories: Sequence[str] = DEFAULT_DIRECTORIES) -> DataFrame:
        """One load per landing batch, in batch order; returns (batch_no, table_name, rows_added).

        The batches are written in one pass and committed together, each as a load of its own. One that is refused
        stops those after it, while those before it stay loaded.
        """
        added = {r[0]: dict.fromkeys(TABLES, 0) for r in files.select("batch_no").distinct().collect()}  # one entry per load
        while True:
            try:
                refused = self._ingest_waiting(files, lines, directories, added)
            except Overtaken:
                continue
            if refused is None:
                break
            counts = self.ingest(files, lines, directories, deliveries=files.where(F.col("batch_no") == refused))
            added[refused] = {r["table_name"]: r["rows_added"] for r in counts.collect()}
        results = [(b, t, n) for b, tables in added.items() for t, n in tables.items()]
        return self.spark.createDataFrame(results, "batch_no bigint, table_name string, rows_added bigint")

    def _ingest_waiting(self, files: DataFrame, lines: DataFrame, directories: Sequence[str], added: dict[int, dict[str, int]]) -> int | None:
        """Load the batches that wait up to the first one that must be refused; returns that one's number.

        Rows added go into ``added`` once their loads are committed.
        """
        state = self.state()
        scan = archive_scan(files, directories).where("batch_no IS NOT NULL")
        waiting = scan.join(self.loaded_files(state.loads).distinct(), "source_file", "left_anti")
        todo = stored(number_files(waiting), "load-files")
        span = todo.agg(F.min("delivery_id"), F.max("delivery_id"), F.min(F.when(F.col("year").isNull(), F.col("batch_no")))).first()
        if span[0] is None:
            return None
        short, staging = self._stage(todo, lines.where(F.col("delivery_id").between(span[0], span[1])))
        names = stored(N.naming_lines(staging), "load-names")
        lacking = names.where(missing_fields() != "").agg(F.min("batch_no")).first()[0]
        refused = min((b for b in (span[2], lacking) if b is not None), default=None)
        if refused is not None:
            todo, short, staging, names = (df.where(F.col("batch_no") < refused) for df in (todo, short, staging, names))
        n_files = {r["batch_no"]: r["count"] for r in todo.groupBy("batch_no").count().orderBy("batch_no").collect()}
        if not n_files:
            return refused

        token = _new_token()
        load_of = F.concat(F.lit(_batch_token(token, "")), F.col("batch_no").cast("string"))
        batches = {_batch_token(token, b): b for b in n_files}
        first_files = todo.select(F.col("file_seq").alias("_file"), "batch_no")

        def with_load(rows: DataFrame) -> DataFrame:
            if "batch_no" not in rows.columns:  # a row comes with the file of its first line
                rows = rows.join(first_files, F.shiftright("first", LINE_BITS) == F.col("_file"))
            return rows.withColumn("load_id", load_of)

        records = {
            PROBLEM_LINES: self._problems(short, staging).withColumn("load_id", load_of),
            LOADED_FILES: todo.select("source_file", load_of.alias("load_id")),
        }
        # The records need none of the tables, so they are written beside them; nothing counts before the markers.
        with ThreadPoolExecutor(max_workers=len(records)) as pool:
            beside = [pool.submit(self._put, t, rows.hint("rebalance"), token) for t, rows in records.items()]
            self._write_tables(names, staging, state, token, list(batches), with_load)
            for record in beside:
                record.result()
        stored_rows = [
            self._rows(t, list(batches)).groupBy("load_id").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).withColumn("t", F.lit(t))
            for t in TABLES
        ]
        written = {load: dict.fromkeys(TABLES, (0, None)) for load in batches}
        for r in reduce(DataFrame.union, stored_rows).collect():  # at most seven rows per load
            written[r["load_id"]][r["t"]] = (r["n"], r["m"])
        marks = [(load, self._marks(n_files[b], written[load])) for load, b in batches.items()]
        if not self._publish_marks(token, state.version, marks):
            raise Overtaken(f"load number {state.version + 1} was taken by another load")
        for load, b in batches.items():
            added[b] = {t: n for t, (n, _) in written[load].items()}
        return refused
