"""A watched delivery folder: each drop is loaded once all of its files have arrived.

Senders write a file under another name and rename it to ``YYYYMMDD/BRANCH/<table>.csv`` once it is whole. When all
files of a drop are there, ``YYYYMMDD/delivery/files.list`` follows: its first line names the drop delivered before
this one (empty for the first) and every further line one file, as ``BRANCH/<table>.csv``. So the order in which files
and drops arrive never matters: a drop waits for its files and for its predecessor.

Each micro-batch stores the lines of new files under its batch id, so a replayed batch replaces its own. The warehouse
knows which drops it has loaded, so a restart neither skips nor repeats one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.pipeline import load_detail_layer
from ledgerline.schemas import DETAIL_TABLES
from ledgerline.sources.extracts import LINE_COLUMNS, numbered_lines, text_lines
from ledgerline.sources.warehouse import Warehouse

LIST_NAME = "delivery/files.list"


class DeliveryStream:
    """The lines that have arrived and the warehouse that they are loaded into."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.arrived = f"{wh.root}/stream/deliveries"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        numbered_lines(batch).write.mode("overwrite").parquet(f"{self.arrived}/batch_id={batch_id}")
        self.load_complete_drops()

    def load_complete_drops(self) -> None:
        """Load every drop whose files and predecessor are there, in the order of delivery."""
        lines = self.wh.spark.read.parquet(self.arrived).select(*LINE_COLUMNS)
        files = {r[0] for r in lines.select("file_path").distinct().collect()}
        lists: dict[str, list[str]] = {}
        for row in lines.where(F.col("file_path").endswith(LIST_NAME)).orderBy("file_path", "line_no").collect():
            lists.setdefault(row["file_path"][:8], []).append(bytes(row["raw"]).decode().strip())
        following = {names[0]: drop for drop, names in lists.items()}
        loaded = self.wh.manifest()["published"]
        drop = following.get(dt.date.fromisoformat(loaded[-1]["drop"]).strftime("%Y%m%d") if loaded else "")
        while drop and {f"{drop}/{name}" for name in lists[drop][1:]} <= files:
            load_detail_layer(self.wh, lines.where(F.col("file_path").startswith(f"{drop}/") & F.col("file_path").endswith(".csv")))
            drop = following.get(drop)


def run_delivery_stream(spark: SparkSession, folder: str, state: DeliveryStream, checkpoint: str, files_per_trigger: int = 1000) -> None:
    """Take in what has arrived in ``folder`` since the last call with this checkpoint."""
    stream = text_lines(spark.readStream.option("maxFilesPerTrigger", files_per_trigger), folder, "*.{csv,list}")
    stream.writeStream.foreachBatch(state.handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


def load_history(wh: Warehouse) -> DataFrame:
    """One row per loaded drop and detail table: its status, delivered records and the table's rows after that drop."""
    rows, seen = [], 0
    for manifest in wh.manifests():
        for drop in manifest["published"][seen:]:
            rows += [(dt.date.fromisoformat(drop["drop"]), spec.name, drop["status"], drop["rows"].get(spec.name, 0),
                      wh.read(spec, manifest).count()) for spec in DETAIL_TABLES]
        seen = len(manifest["published"])
    return wh.spark.createDataFrame(rows, "drop_date date, table_name string, status string, source_rows long, table_rows long")
