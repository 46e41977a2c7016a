"""Streaming ingestion of laboratory results."""

from collections import defaultdict
from collections.abc import Collection
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, to_date, trunc, when
from pyspark.sql.streaming import DataStreamWriter

from cohortspark.functions.scalars import epoch_day, is_finite
from cohortspark.operators.quality import ACCEPTED_FOLDER, with_destination
from cohortspark.sources.store import PartitionedTable
from cohortspark.streaming.live_table import LiveTable, is_late


class StreamingLabResults(LiveTable):
    """Deduplicate an at-least-once feed of lab results and quarantine invalid records.

    A duplicate can arrive at any later time, and keeping every id in streaming state would grow
    with the warehouse's largest table. Duplicates retain their original arrival day, though, so
    each batch is anti-joined only against stored results from the same days. The table is
    partitioned by arrival month and sorted by day so that reads can skip all other days.
    """

    name = "stream_lab_intake"

    def writer(self) -> DataStreamWriter:
        status = (
            when(isnull("measurement_datetime"), "no_time")
            .when(isnull("measurement_source_value"), "no_test")
            .when(is_finite(col("value_as_number")), ACCEPTED_FOLDER)
            .otherwise("no_value")
        )
        validated_df = with_destination(
            self.feed("measurement").withColumn("status", status)
        )
        return validated_df.writeStream.foreachBatch(self._store_new_results)

    def results(self) -> DataFrame:
        """Read all results with their ``status`` and ``destination`` (accepted or quarantine)."""
        return (
            PartitionedTable(self.spark, self.path, "batch")
            .read()
            .drop("batch", "arrival_day")
        )

    def read(self) -> DataFrame:
        """Count total and late results by arrival month and status."""
        return (
            self.results()
            .groupBy("arrival_month", "status")
            .agg(
                count("*").alias("n_results"),
                count_if(is_late("measurement_datetime")).alias("n_late"),
            )
        )

    def stored_on(self, days: Collection[int]) -> DataFrame | None:
        """Return the stored results that first arrived on these epoch days, or None if none did."""
        batch_ids = {
            batch_id for day in days for batch_id in self._batches_by_day.get(day, ())
        }
        if not batch_ids:
            return None
        months = {(date(1970, 1, 1) + timedelta(day)).replace(day=1) for day in days}
        arrival_filter = col("arrival_month").isin(*months) & col("arrival_day").isin(
            *days
        )
        table = PartitionedTable(self.spark, self.path, "batch")
        return table.read(map(table.part, batch_ids)).filter(arrival_filter)

    @cached_property
    def _batches_by_day(self) -> defaultdict[int, set[int]]:
        """Batch ids by arrival day, loaded from commit markers once, then updated in memory."""
        batch_ids_by_day = defaultdict(set)
        for batch_id, partition in (
            PartitionedTable(self.spark, self.path, "batch").parts().items()
        ):
            for day in partition.details["arrival_days"]:
                batch_ids_by_day[day].add(batch_id)
        return batch_ids_by_day

    def _store_new_results(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_date = to_date("insert_datetime")
        dated_df = batch_df.withColumns(
            {
                "arrival_month": trunc(arrival_date, "month"),
                "arrival_day": epoch_day(arrival_date),
            }
        )
        days = sorted(
            day for (day,) in dated_df.select("arrival_day").distinct().collect()
        )
        deduped_df = dated_df.dropDuplicates(["measurement_id"])
        if (existing_df := self.stored_on(days)) is not None:
            deduped_df = deduped_df.join(existing_df, "measurement_id", "left_anti")
        partition_cols = ["destination", "arrival_month"]
        sorted_df = deduped_df.sortWithinPartitions(*partition_cols, "arrival_day")
        PartitionedTable(self.spark, self.path, "batch").write(
            batch_id, sorted_df, partition_cols, arrival_days=days
        )
        for day in days:
            self._batches_by_day[day].add(batch_id)
