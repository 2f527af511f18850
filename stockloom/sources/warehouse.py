"""Versioned, file-based tables that can be replaced without exposing partial writes to readers.

Overwriting a Parquet table in place loses data if the job fails mid-write. Instead, each
replacement is written to a new directory, committed with a version record, and then registered in
the catalog. Version records let a later session complete an interrupted commit and re-register
tables when the catalog is not persistent. Files are never deleted; see ``superseded_paths``.
"""

import dataclasses
import hashlib
import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.sources import files
from stockloom.sources.scratch import create_scratch_folder

_VERSIONS_FOLDER = "_versions"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. If ``view`` is set, reads go through a view of that name."""

    layer: str
    name: str
    partition_by: str | None = None
    view: str | None = None
    bucket_by: tuple[str, ...] = ()

    @property
    def public_name(self) -> str:
        """The unqualified table or view name exposed to readers."""
        return self.view or self.name


@dataclass(frozen=True)
class Version:
    """Metadata for a published table version."""

    number: int
    folder: str
    columns: str
    # Identifies the source of this version, such as a run or batch, so a restart can skip it.
    tag: str | None = None
    # Maps each partition overwritten since ``folder`` was written to its current directory.
    moved: Mapping[str, str] = field(default_factory=dict)
    buckets: int = 1
    # Active catalog entry (0 or 1) of a partitioned table; alternates on each full replacement.
    entry: int = 0


class WarehouseError(RuntimeError):
    """Raised when a table is missing or its name belongs to an object that must not be replaced."""


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _digest(text: str) -> str:
    """Hash a table property value, since Spark redacts values containing words such as "url"."""
    return hashlib.sha256(text.encode()).hexdigest()


def _repartition_for_write(table: Table, version: Version, df: DataFrame) -> DataFrame:
    """Repartition by bucket, or rebalance by partition column so Spark splits large partitions."""
    if table.bucket_by:
        return df.repartition(version.buckets, *table.bucket_by)
    return df.hint("rebalance", table.partition_by) if table.partition_by else df


class Warehouse:
    """Manages the tables under ``root``. Each table supports only one writer at a time.

    Each layer maps to a schema named ``<prefix><layer>`` in the session catalog. Dashboards
    and other readers can query those schemas directly without a ``Warehouse`` instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        file_format: str = "parquet",
    ) -> None:
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"a schema prefix takes small letters, digits and _, not {prefix!r}"
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self.file_format = file_format
        self._versions: dict[Table, Version | None] = {}
        self._views: dict[str, str] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage with a unique schema prefix."""
        return cls(
            spark, create_scratch_folder(spark), prefix=f"scratch_{uuid4().hex[:12]}_"
        )

    def name(self, table: Table) -> str:
        """Return the schema-qualified name used to query the table."""
        return f"{self.prefix}{table.layer}.{table.public_name}"

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location under the warehouse root."""
        return f"{self.root}/_checkpoints/{job_name}"

    def version(self, table: Table) -> Version:
        """Return the table's current version."""
        version = self._find(table)
        if version is None:
            raise WarehouseError(
                f"{self.name(table)} has not been built under {self.root}"
            )
        return version

    def has(self, table: Table, tag: str | None = None) -> bool:
        """Return whether the table exists and its current version matches ``tag``, if given."""
        version = self._find(table)
        return version is not None and tag in (None, version.tag)

    def read(self, table: Table) -> DataFrame:
        """Read the table through the catalog."""
        self.version(table)
        return self.spark.table(self.name(table))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        tag: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        num_buckets: int = 1,
    ) -> None:
        """Create or fully replace the table. ``df`` may be derived from the table itself.

        ``audit`` validates the written data before it is published and can raise to abort the
        commit (write-audit-publish).
        """
        previous = self._find(table)
        number, entry = (
            (1, 0) if previous is None else (previous.number + 1, 1 - previous.entry)
        )
        schema_ddl = df.schema.toNullable().toDDL()
        version = Version(
            number, uuid4().hex, schema_ddl, tag, buckets=num_buckets, entry=entry
        )
        path = self._path(table, version.folder)
        self._write(table, version, df, path)
        if audit is not None:
            audit(self.spark.read.load(path, self.file_format, df.schema))
        self._switch(table, version)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched."""
        previous = self.version(table)
        data_dir = uuid4().hex
        self._write(table, previous, df, self._path(table, data_dir))
        output_names = files.list_names(self.spark, self._path(table, data_dir))
        partition_dirs = {
            name: data_dir
            for name in output_names
            if name.startswith(f"{table.partition_by}=")
        }
        version = dataclasses.replace(
            previous,
            number=previous.number + 1,
            moved={**previous.moved, **partition_dirs},
        )
        self._write_record(table, version)
        self._register_partitions(table, version, partition_dirs)
        self._versions[table] = version

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, creating the table if needed. A failure may leave a partial write."""
        if not self.has(table):
            self.replace(table, df)
            return
        version = self.version(table)
        name = self._entry_name(table, version)
        repartitioned_df = _repartition_for_write(table, version, df)
        repartitioned_df.select(*self.spark.table(name).columns).write.insertInto(name)
        self.spark.catalog.refreshTable(name)

    def append_once(self, table: Table, df: DataFrame, delivery: str) -> None:
        """Idempotently append rows to an unpartitioned, unbucketed table.

        A retry with the same ``delivery`` ID adds only the files missed by an interrupted attempt.
        """
        version = self.version(table)
        data_dir = self._path(table, version.folder)
        staging_dir = f"{data_dir}/_delivery_{delivery}"
        if not files.exists(self.spark, staging_dir):
            temp_dir = self._path(table, uuid4().hex)
            self._write(table, version, df, temp_dir)
            files.move(self.spark, temp_dir, staging_dir)
        for name in files.list_names(self.spark, staging_dir):
            if name.startswith("part-"):
                files.move(self.spark, f"{staging_dir}/{name}", f"{data_dir}/{name}")
        self.spark.catalog.refreshTable(self._entry_name(table, version))

    def publish_view(self, view: Table, query: str) -> None:
        """Create or update a permanent view defined by ``query``."""
        name = self.name(view)
        if self._views.get(name) != query:
            # CREATE OR REPLACE would drop the view first.
            command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
            self.spark.sql(f"{command} VIEW {name} AS {query}")
            self._views[name] = query

    def sink_folder(self, table: Table, schema: StructType) -> str:
        """Return the output directory for a streaming file sink, creating the table if needed."""
        if not self.has(table):
            self._switch(table, Version(1, uuid4().hex, schema.toNullable().toDDL()))
        return self._path(table, self.version(table).folder)

    def superseded_paths(self) -> Iterator[str]:
        """Yield paths left by old versions and failed writes for a retention job to delete.

        They are safe to delete once active readers finish, provided no job wrote during the scan.
        """
        for layer_dir in self._subfolders(self.root):
            for table_dir in self._subfolders(layer_dir):
                record_paths = self._records(table_dir)
                if record_paths:
                    yield from self._unused_folders(
                        table_dir, self._read_record(record_paths[-1])
                    )
                    yield from record_paths[:-1]

    def _unused_folders(self, table_dir: str, version: Version) -> Iterator[str]:
        for data_dir in self._subfolders(table_dir):
            if not data_dir.endswith((version.folder, *version.moved.values())):
                yield data_dir
                continue
            for name in files.list_names(self.spark, data_dir):
                if name in version.moved and not data_dir.endswith(version.moved[name]):
                    yield f"{data_dir}/{name}"

    def _subfolders(self, parent_dir: str) -> list[str]:
        names = files.list_names(self.spark, parent_dir)
        return [f"{parent_dir}/{name}" for name in names if not name.startswith("_")]

    def _find(self, table: Table) -> Version | None:
        if table not in self._versions:
            record_paths = self._records(self._path(table))
            version = self._read_record(record_paths[-1]) if record_paths else None
            if version is not None:
                self._register(table, version)
            self._versions[table] = version
        return self._versions[table]

    def _entry_name(self, table: Table, version: Version) -> str:
        suffix = f"_{version.entry}" if table.partition_by else ""
        return f"{self.prefix}{table.layer}.{table.name}{suffix}"

    def _path(self, table: Table, *parts: str) -> str:
        return "/".join((self.root, table.layer, table.name, *parts))

    def _create_schema(self, table: Table) -> str:
        # Dropping a schema deletes its directory, so keep that location separate from table data.
        schema = self.prefix + table.layer
        schema_dir = f"{self.root}/_schemas/{table.layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_to_sql_literal(schema_dir)}"
        )
        return schema

    def _write(self, table: Table, version: Version, df: DataFrame, path: str) -> None:
        writer = _repartition_for_write(table, version, df).write.format(
            self.file_format
        )
        if not table.bucket_by:
            writer.save(path, partitionBy=table.partition_by)
            return
        # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
        temp_table = f"{self._create_schema(table)}.draft_{uuid4().hex}"
        writer.bucketBy(version.buckets, *table.bucket_by)
        writer.saveAsTable(temp_table, partitionBy=table.partition_by, path=path)
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _records(self, table_dir: str) -> list[str]:
        """Return the paths of a table's version records, oldest first."""
        versions_dir = f"{table_dir}/{_VERSIONS_FOLDER}"
        names = files.list_names(self.spark, versions_dir)
        return [f"{versions_dir}/{name}" for name in names if name.endswith(".json")]

    def _read_record(self, path: str) -> Version:
        return Version(**json.loads(files.read_text(self.spark, path)))

    def _write_record(self, table: Table, version: Version) -> None:
        # Invalidate the cache first so the next lookup repairs the catalog if the commit fails.
        self._versions.pop(table, None)
        path = self._path(table, _VERSIONS_FOLDER, f"{version.number:010d}.json")
        files.create_text_file(
            self.spark, path, json.dumps(dataclasses.asdict(version))
        )

    def _switch(self, table: Table, version: Version) -> None:
        self._write_record(table, version)
        self._register(table, version)
        self._versions[table] = version

    def _register(self, table: Table, version: Version) -> None:
        """Register the version in the catalog, replacing any previous registration.

        Partition registration is not atomic, so a partitioned table is read through a view that
        switches to the alternate catalog entry only after all its partitions are registered.
        """
        sql = self.spark.sql
        name = self._entry_name(table, version)
        location = _to_sql_literal(self._path(table, version.folder))
        self._create_schema(table)

        # Reuse the catalog entry via SET LOCATION if its schema and partitions are unchanged.
        definition = f"({version.columns}) USING {self.file_format}"
        if table.partition_by:
            definition += f" PARTITIONED BY ({table.partition_by})"
        if table.bucket_by:
            definition += f" CLUSTERED BY ({', '.join(table.bucket_by)})"
            definition += f" INTO {version.buckets} BUCKETS"
        layout_hash = _digest(
            f"{definition} {version.folder if table.partition_by else None}"
        )
        if self._registered_layout(name) == layout_hash:
            sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            sql(f"DROP TABLE IF EXISTS {name}")
            sql(
                f"CREATE TABLE {name} {definition} LOCATION {location} TBLPROPERTIES "
                f"(stockloom.root = '{_digest(self.root)}', stockloom.layout = '{layout_hash}')"
            )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(name)
            self._register_partitions(table, version, version.moved)
        if table.view or table.partition_by:
            columns = ", ".join(self.spark.table(name).columns)
            self.publish_view(table, f"SELECT {columns} FROM {name}")

    def _registered_layout(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if properties.get("stockloom.root") != _digest(self.root):
            raise WarehouseError(
                f"{name} belongs to another warehouse; choose another prefix"
            )
        return properties["stockloom.layout"]

    def _register_partitions(
        self, table: Table, version: Version, partition_dirs: Mapping[str, str]
    ) -> None:
        alter_sql = f"ALTER TABLE {self._entry_name(table, version)}"
        for partition_name, data_dir in partition_dirs.items():
            column, _, value = partition_name.partition("=")
            partition_spec = f"PARTITION ({column} = {_to_sql_literal(unquote(value))})"
            location = f"LOCATION {_to_sql_literal(self._path(table, data_dir, partition_name))}"
            self.spark.sql(f"{alter_sql} ADD IF NOT EXISTS {partition_spec} {location}")
            self.spark.sql(f"{alter_sql} {partition_spec} SET {location}")
