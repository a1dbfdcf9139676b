"""Detect orphan items using a Bloom filter of all order ids seen so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import total
from tillworks.storage.warehouse import Warehouse

# Ids per word at full capacity, which gives a false positive rate of about 0.2%.
IDS_PER_WORD = 3
BITS_PER_ID = 7


class OrderBloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table of 64-bit words.

    Each id sets a few bits in one word, so insertion is a grouped ``bit_or`` and a membership test is a
    join. The filter uses about three bytes per id and never has to fit on one machine. Beyond
    ``capacity`` ids it misses more orphans, but it never reports a known order id as an orphan.
    """

    def __init__(self, warehouse: Warehouse, capacity: int):
        self._words = capacity // IDS_PER_WORD + 1
        self._id_type = warehouse.id_type
        # Filters of different sizes hash ids to different words, so they must not share a table.
        self.table = warehouse.snapshots(
            f"known_orders/{self._words}_words", "word bigint, bits bigint"
        )

    def extend(self, orders: DataFrame, version: int) -> None:
        """Add a batch's order ids to the filter."""
        new_bits = self._placed(orders.select("order_id")).selectExpr(
            "word", "mask AS bits"
        )
        merged = (
            self.table.read(before=version)
            .union(new_bits)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        self.table.write(merged, version)

    def screen(self, items: DataFrame) -> DataFrame:
        """Return exact item totals for each order id that is definitely not in the filter."""
        totals = items.groupBy("order_id").agg(
            F.count("*").alias("item_rows"),
            total("sale_price").alias("revenue"),
            F.min("batch_no").alias("first_batch_no"),
        )
        return (
            self._placed(totals)
            .join(self.table.read(), "word", "left")
            .filter("coalesce(bits, 0) & mask != mask")
            .select(*totals.columns)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        order_id_expr = f"CAST(order_id AS {self._id_type})"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(pattern, {6 * i}) & 63))"
            for i in range(BITS_PER_ID)
        )
        return (
            df.filter("order_id IS NOT NULL")
            .selectExpr("*", f"xxhash64({order_id_expr}, 1) AS pattern")
            .selectExpr(
                "*",
                f"pmod(xxhash64({order_id_expr}), {self._words}) AS word",
                f"{' | '.join(bit_exprs)} AS mask",
            )
        )
