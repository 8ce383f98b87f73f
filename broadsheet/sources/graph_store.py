"""Versioned property graph storage with atomic updates."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.filesystem import Location
from broadsheet.operators.graph import Graph
from broadsheet.operators.graph_writes import get_max_edge_id
from broadsheet.operators.keyed import latest_per_key, upsert
from broadsheet.operators.stacking import union_all
from broadsheet.schemas import RECEIPT_SCHEMA
from broadsheet.sources.tables import empty_table, load_table
from broadsheet.sources.versions import SNAPSHOT_INTERVAL, VersionedFolder
from broadsheet.workspace import materialize

_PRIMARY_KEYS = {"nodes": "node_id", "edges": "edge_id", "receipts": "request_id"}
# A version that modifies edges records the maximum edge ID in the name of an empty marker directory.
_LAST_EDGE_ID_PREFIX = "_last_edge_id="


def load_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """Load a graph from the ``graph_nodes`` and ``graph_edges`` tables in ``tables_dir``."""
    return Graph(
        load_table(spark, tables_dir, "graph_nodes"),
        load_table(spark, tables_dir, "graph_edges"),
    )


class GraphVersion:
    """One version of a graph: its ``nodes``, its ``edges`` and the ``receipts`` of the requests applied so far.

    The versions under ``root`` build on a read-only ``base`` graph. Each stores a full snapshot or a delta for
    every table it modifies. Versions are published atomically, so an interrupted run leaves the previous
    version readable, and if two runs update the same version, one fails.
    """

    def __init__(self, base: Graph, root: str, version: int | None = None):
        """Open ``version``, defaulting to the latest. Version -1 is the base graph."""
        self._base = base
        self._spark = base.nodes.sparkSession
        self._versions = VersionedFolder(self._spark, root)
        self.number = self._versions.next_version() - 1 if version is None else version

    @cached_property
    def graph(self) -> Graph:
        return Graph(
            self._read("nodes", self._base.nodes), self._read("edges", self._base.edges)
        )

    @cached_property
    def extensible_graph(self) -> Graph:
        """The graph with ``last_edge_id`` set from the latest marker, falling back to a scan of the base graph."""
        recorded_edge_ids = (
            int(name.removeprefix(_LAST_EDGE_ID_PREFIX))
            for version in range(self.number, -1, -1)
            for name in Location(self._spark, self._versions.path(version)).names()
            if name.startswith(_LAST_EDGE_ID_PREFIX)
        )
        graph = Graph(self.graph.nodes, self.graph.edges, next(recorded_edge_ids, None))
        return Graph(graph.nodes, graph.edges, get_max_edge_id(graph))

    @cached_property
    def receipts(self) -> DataFrame:
        return self._read("receipts", empty_table(self._spark, RECEIPT_SCHEMA))

    def replace(self, **tables: DataFrame) -> "GraphVersion":
        """Publish and return the next version, fully replacing the given tables."""
        with self._versions.publish(self.number + 1) as staging_path:
            for name, table in tables.items():
                staged_df = materialize(table, f"{staging_path}/{name}")
                if name.endswith("edges"):
                    max_edge_id = max(
                        self.extensible_graph.last_edge_id,
                        get_max_edge_id(Graph(self.graph.nodes, staged_df)),
                    )
                    Location(
                        self._spark,
                        f"{staging_path}/{_LAST_EDGE_ID_PREFIX}{max_edge_id}",
                    ).make_folder()
        return GraphVersion(self._base, self._versions.root, self.number + 1)

    def update(self, whole: bool = False, **changes: DataFrame) -> "GraphVersion":
        """Publish and return the next version, upserting the given rows by primary key.

        Writes full snapshots if ``whole`` is set or a snapshot is due; otherwise writes only the changed rows.
        """
        current_tables = {
            "nodes": self.graph.nodes,
            "edges": self.graph.edges,
            "receipts": self.receipts,
        }
        is_snapshot_due = (
            self.number >= 0 and (self.number + 1) % SNAPSHOT_INTERVAL == 0
        )
        if whole or is_snapshot_due:
            return self.replace(
                **{
                    name: upsert(current_tables[name], df, [_PRIMARY_KEYS[name]])
                    for name, df in changes.items()
                }
            )
        return self.replace(**{f"changed_{name}": df for name, df in changes.items()})

    def _read(self, name: str, table: DataFrame) -> DataFrame:
        delta_paths = {}
        for version in range(self.number, -1, -1):
            path = self._versions.path(version)
            entries = Location(self._spark, path).names()
            if not entries:
                raise FileNotFoundError(path)
            if name in entries:
                table = self._spark.read.parquet(f"{path}/{name}")
                break
            if f"changed_{name}" in entries:
                delta_paths[version] = f"{path}/changed_{name}"
        if not delta_paths:
            return table
        reader = self._spark.read.schema(table.schema)
        changes = union_all(
            *(
                reader.parquet(path).withColumn("_version", F.lit(v))
                for v, path in delta_paths.items()
            )
        )
        if len(delta_paths) > 1:
            changes = latest_per_key(changes, [_PRIMARY_KEYS[name]], F.col("_version"))
        return upsert(table, changes.drop("_version"), [_PRIMARY_KEYS[name]])
