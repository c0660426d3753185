"""Maintain the order history by upserting late-arriving and corrected orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, desc, isnull, lit, when

from boomerang.operators.joins import lookup
from boomerang.operators.reports import top_per_group
from boomerang.settings import PREFERRED_SOURCE
from boomerang.sources.schemas import LABELLED_ORDERS, to_ddl
from boomerang.sources.workspace import Workspace

BASE_TABLE = "order_history"
UPSERTS_TABLE = "order_history_upserts"
UPSERT_COLUMNS = {"line_id": "bigint", **LABELLED_ORDERS, "merge_action": "string"}


class OrderHistory:
    """Merge-on-read order history: a large base table plus one upsert row per inserted or replaced order id.

    A merge reads only the base table's ids and sources and rewrites only the upserts, so its cost
    scales with the deliveries. Upserts retain their `line_id`, which makes merges idempotent and
    independent of how the lines are batched.
    """

    def __init__(self, workspace: Workspace, preferred_source: str = PREFERRED_SOURCE):
        self._workspace = workspace
        self._is_preferred = col("source") == preferred_source

    def exists(self) -> bool:
        """Return whether the base table exists."""
        return self._workspace.has(BASE_TABLE)

    def start(self, orders: DataFrame) -> None:
        """Initialize the base table with `orders`."""
        self._workspace.write(BASE_TABLE, orders.select(*LABELLED_ORDERS))

    def merge(self, updates: DataFrame) -> None:
        """Upsert delivered orders, which must include `line_id`.

        Updates are deduplicated by order id, prioritizing the preferred source and then the latest line. The selected
        row replaces all rows with its id, except that other sources never overwrite the preferred source.
        """
        if self._workspace.has(UPSERTS_TABLE):
            updates = updates.unionByName(self._upserts().drop("merge_action"))
        deduplicated = top_per_group(
            updates,
            ["order_id"],
            [self._is_preferred.desc(), desc("line_id")],
            1,
            "place",
        )
        existing_ids = (
            lookup(
                self._base(),
                updates.select("order_id").distinct(),
                "order_id",
                "left_semi",
            )
            .groupBy("order_id")
            .agg(bool_or(self._is_preferred).alias("has_preferred"))
        )
        is_new = isnull("has_preferred")
        upserts = (
            deduplicated.join(existing_ids, "order_id", "left")
            .filter(is_new | self._is_preferred | ~col("has_preferred"))
            .withColumn("merge_action", when(is_new, "inserted").otherwise("replaced"))
        )
        self._workspace.write(UPSERTS_TABLE, upserts.select(*UPSERT_COLUMNS))

    def read(self) -> DataFrame:
        """Return all current orders, with a `merge_action` indicating how each differs from the base table."""
        base = self._base().withColumn("merge_action", lit("unchanged"))
        if not self._workspace.has(UPSERTS_TABLE):
            return base
        upserts = self._upserts().drop("line_id")
        return lookup(
            base, upserts.select("order_id"), "order_id", "left_anti"
        ).unionByName(upserts)

    def compact(self) -> None:
        """Compact the upserts into a new base table, discarding their line ids. Use when the upserts grow large.

        Safe to interrupt: reapplying the upserts to the new base table does not change any order.
        """
        if self._workspace.has(UPSERTS_TABLE):
            self.start(self.read())
            self._workspace.write(UPSERTS_TABLE, self._upserts().limit(0))

    def _base(self) -> DataFrame:
        return self._workspace.read(BASE_TABLE, to_ddl(LABELLED_ORDERS))

    def _upserts(self) -> DataFrame:
        return self._workspace.read(UPSERTS_TABLE, to_ddl(UPSERT_COLUMNS))
