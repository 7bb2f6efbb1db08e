"""Split raw input into typed records and a quarantine. Invalid input never fails a job and is never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.plans.messages import MESSAGE_KEY, SUMMARY_COLUMNS, decode_summaries
from transitpulse.plans.validation import OK, judge_documents, validate_journey_lines
from transitpulse.settings import require_settings
from transitpulse.sinks.tables import OutputTable


class ValidationResult:
    """Validation output, stored in the `zone=accepted` and `zone=quarantine` partitions of one table.

    Both are written in a single pass and a single commit, so together they always hold exactly the input.
    """

    def __init__(self, table: OutputTable):
        self.table = table

    def everything(self) -> DataFrame:
        return self.table.read().drop("zone")

    def accepted(self) -> DataFrame:
        return self.table.read().filter(F.col("zone") == "accepted").drop("zone")

    def quarantined(self) -> DataFrame:
        return self.table.read().filter(F.col("zone") == "quarantine").drop("zone")


def validate_journeys(located_lines: DataFrame, output_path: str) -> ValidationResult:
    """Write valid lines as typed journeys and quarantine the rest with their raw content and verdict."""
    columns = [
        "path",
        "line_no",
        "verdict",
        "source",
        "dt",
        "hr",
        "line",
        "modes",
        "journey",
        "content",
    ]
    return _write_validation_result(
        validate_journey_lines(located_lines).select(*columns),
        F.col("verdict") == OK,
        "content",
        output_path,
    )


def validate_documents(documents: DataFrame, output_path: str) -> ValidationResult:
    """Write each document's verdict and entry counts, retaining the raw content of invalid documents."""
    columns = [
        "path",
        "verdict",
        "content_bytes",
        "entries",
        "entries_without_line",
        "content",
    ]
    return _write_validation_result(
        judge_documents(documents).select(*columns),
        F.col("verdict") == OK,
        "content",
        output_path,
    )


def validate_summaries(messages: DataFrame, output_path: str) -> ValidationResult:
    """Deduplicate summary topic messages and write them as typed columns, retaining the raw text of invalid ones."""
    decoded_df = decode_summaries(messages.select(*MESSAGE_KEY, "message").distinct())
    columns = [*MESSAGE_KEY, *SUMMARY_COLUMNS, "is_valid", "message"]
    return _write_validation_result(
        decoded_df.select(*columns), F.col("is_valid"), "message", output_path
    )


def _write_validation_result(
    validated_df: DataFrame, is_accepted: Column, raw_column: str, output_path: str
) -> ValidationResult:
    require_settings(output_root=output_path)
    table = OutputTable(validated_df.sparkSession, output_path, ["zone"], gather=False)
    zone = F.when(is_accepted, "accepted").otherwise("quarantine")
    table.replace_all(
        validated_df.withColumns(
            {raw_column: F.when(~is_accepted, F.col(raw_column)), "zone": zone}
        )
    )
    return ValidationResult(table)
