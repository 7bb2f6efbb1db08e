"""A journey-records table partitioned by dt and hr, with support for single-day backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.clock import dt_and_hr
from transitpulse.functions.text import non_empty
from transitpulse.settings import require_settings
from transitpulse.sinks.tables import OutputTable


class JourneyArchive:
    """Journey records, stored as delivered until a backfill cleans their date partition."""

    def __init__(self, spark: SparkSession, path: str):
        require_settings(output_root=path)
        self.table = OutputTable(spark, path, ["dt", "hr"])

    def store(self, records: DataFrame, load_name: str) -> None:
        """Append records as is, including duplicates. Each `load_name` is applied only once."""
        self.table.append(records.select("*", *dt_and_hr("ingest_time")), load_name)

    def backfill(self, day: date) -> None:
        """Rewrite one day, dropping duplicates and records without a line. Files for other days are untouched.

        The overwrite is atomic and idempotent, and also clears hours that end up empty.
        """
        dates = [day.isoformat()]
        cleaned = self.table.read(dates).filter(non_empty("line_ref.value")).distinct()
        self.table.replace_partitions(cleaned, clearing=dates)

    def hourly_contents(self) -> DataFrame:
        """Count total rows, distinct records and rows without a line in each hourly partition."""
        return (
            self.table.read()
            .groupBy("dt", "hr")
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_distinct("record_id").alias("distinct_records"),
                F.count_if(~non_empty("line_ref.value")).alias("without_line"),
            )
        )
