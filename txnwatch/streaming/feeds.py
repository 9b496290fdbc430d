"""Streaming sources: files in a landing directory, or a stored table replayed as a backfill.

Replay works the same way at any scale. Each run stages the source rows it has not yet seen in a few
partitions under `waiting`, then moves them to `arrived` one at a time, each as one micro-batch:

    <target>/replay/<stream>/<table>/waiting/<run>/part=<n>/
    <target>/replay/<stream>/<table>/arrived/<run>-<n>/

Each row is therefore replayed once, as first seen, even if a job rewrites the source files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size, xxhash64

from txnwatch.schema import Table
from txnwatch.sources.database import read_table
from txnwatch.sources.scratch import IntermediateTables
from txnwatch.sources.store import Store

# Maximum number of files read from a feed directory per micro-batch.
FILES_PER_BATCH_SETTING = "spark.txnwatch.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = "1000"

# Number of micro-batches that a replay splits new source rows into.
REPLAY_BATCHES_SETTING = "spark.txnwatch.replayBatches"
_DEFAULT_REPLAY_BATCHES = "3"

# Identify replayed rows by key and a hash of the required columns, as deleted keys may be reused.
_IDENTITY = {"_key": "bigint", "_values": "bigint"}


class Feed:
    """Input for the stream `name`: the tables in `folder` if given, or a replay of `source`."""

    def __init__(self, store: Store, name: str, source: str, folder: str | None):
        self.store = store
        self.name = name
        self.is_replay = folder is None
        self._source = source
        self._folder = f"{store.location}/replay/{name}" if folder is None else folder
        self._cut_points: list[str] | None = None

    def open(
        self,
        table: Table,
        *columns: str,
        order: str | None = None,
        needed: Column | None = None,
    ) -> DataFrame:
        """Read `columns` of `table` (all by default) as a streaming DataFrame.

        A replay emits only rows matching `needed`, in ascending ranges of `order` (the key by
        default). Range boundaries come from the first table opened, to keep all tables aligned.
        """
        schema = Table.of(
            table.name, **{c: table.types[c] for c in columns or table.columns}
        )
        spark = self.store.spark
        folder = f"{self._folder}/{table.name}"
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = spark.readStream.schema(schema.ddl).option("maxFileAge", "36500d")
        if self.is_replay:
            needed = lit(True) if needed is None else needed
            self._take_new_rows(table, schema, order or table.key, needed)
            reader = reader.option("recursiveFileLookup", True)
            folder = f"{folder}/arrived"
            self.store.folders.make(folder)
        else:
            max_files = spark.conf.get(
                FILES_PER_BATCH_SETTING, _DEFAULT_FILES_PER_BATCH
            )
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(folder).select(*schema.columns)

    def deliveries(self) -> Iterator[None]:
        """Yield after publishing each staged replay partition, or once if there are none."""
        moves_by_batch = defaultdict(list)
        staged_glob = f"{self._folder}/*/waiting/[0-9]*/part=*"
        for path in self.store.folders.matching(staged_glob) if self.is_replay else ():
            table_folder, _, run, partition = path.rsplit("/", 3)
            index = int(partition.partition("=")[2])
            moves_by_batch[int(run), index].append(
                (path, f"{table_folder}/arrived/{run}-{index}")
            )
        if not moves_by_batch:
            yield
        for _, moves in sorted(moves_by_batch.items()):
            for move in moves:
                self.store.folders.rename(*move)
            yield

    def _take_new_rows(
        self, table: Table, schema: Table, order: str, needed: Column
    ) -> None:
        spark = self.store.spark
        folders = self.store.folders
        folder = f"{self._folder}/{table.name}"
        row_hash = xxhash64(
            table.key, *(field.name for field in table.details if field.required)
        )
        df = read_table(spark, self._source, table).filter(needed)
        df = df.withColumns(dict(zip(_IDENTITY, (col(table.key), row_hash))))
        run_count = len(folders.matching(f"{folder}/waiting/[0-9]*"))
        with IntermediateTables() as intermediates:
            if run_count:
                reader = spark.read.schema(Table.of("replayed", **_IDENTITY).ddl)
                replayed_keys = reader.option("recursiveFileLookup", True).parquet(
                    folder
                )
                new_keys = intermediates.materialize(
                    df.select(*_IDENTITY).subtract(replayed_keys)
                )
                if new_keys.isEmpty():
                    return
                df = df.join(new_keys, list(_IDENTITY), "left_semi")
            output_df = df.select(
                *schema.columns, *_IDENTITY, self._part(df, order).alias("part")
            )
            with folders.staged(f"{folder}/waiting/{run_count}") as staging_path:
                output_df.hint("rebalance", "part").write.partitionBy("part").parquet(
                    staging_path
                )

    def _part(self, df: DataFrame, order: str) -> Column:
        """Return a partition index that splits `order` into ranges of roughly equal row count."""
        n_batches = int(
            self.store.spark.conf.get(REPLAY_BATCHES_SETTING, _DEFAULT_REPLAY_BATCHES)
        )
        if not self._cut_points:
            quantiles = percentile_approx(
                order, [(n + 1) / n_batches for n in range(n_batches)]
            )
            self._cut_points = df.agg(quantiles.cast("array<string>")).first()[0]
        bounds = lit((self._cut_points or [])[:-1]).cast(
            f"array<{dict(df.dtypes)[order]}>"
        )
        return size(F.filter(bounds, lambda bound: col(order) > bound))
