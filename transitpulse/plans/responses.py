"""Validate, deduplicate and count the feed's HTTP responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import dt_and_hr
from transitpulse.functions.json_values import UNLIMITED, is_well_formed
from transitpulse.functions.paths import landing_path
from transitpulse.functions.text import utf8_size
from transitpulse.operators.barrier import evaluate_once
from transitpulse.operators.ranking import latest_per_key

FAILURE_EXCERPT_CHARS = 300
_FIRST_ERROR_STATUS = 400


def has_success_status() -> Column:
    """Return whether the HTTP status is below 400, or null if there was no response."""
    return F.col("http_status") < _FIRST_ERROR_STATUS


def document_text() -> Column:
    """Strip line breaks from the response body. In well-formed JSON they occur only as whitespace."""
    return F.replace(F.replace("body", F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def extract_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response's outcome without the full body. `hdfs_path` and `payload_bytes` are null on failure."""
    validated = evaluate_once(
        responses,
        "ok",
        F.when(has_success_status(), is_well_formed("body", UNLIMITED)).otherwise(
            False
        ),
    )
    ok = F.col("ok")
    return validated.select(
        "response_id",
        "source",
        "ingest_time",
        *dt_and_hr("ingest_time"),
        "http_status",
        "fetch_ms",
        "ok",
        F.when(ok, landing_path("source", "ingest_time")).alias("hdfs_path"),
        F.when(ok, utf8_size(document_text())).alias("payload_bytes"),
        F.when(~ok, F.left("body", F.lit(FAILURE_EXCERPT_CHARS))).alias("body_excerpt"),
    )


def deduplicate_documents(outcomes: DataFrame) -> DataFrame:
    """Keep the latest successful response per path. A source's responses in the same second share a path."""
    return latest_per_key(
        outcomes.filter("ok"), ["hdfs_path"], ["ingest_time", "response_id"]
    )


def compute_hourly_counts(ledger: DataFrame) -> DataFrame:
    """Count responses, responses that failed to land, and raw zone documents and bytes per source and hour."""
    keys = ["source", "dt", "hr"]
    polled = ledger.groupBy(*keys).agg(
        F.count("*").alias("responses"), F.count_if(~F.col("landed")).alias("failed")
    )
    deduped = deduplicate_documents(ledger.filter("landed"))
    stored = deduped.groupBy(*keys).agg(
        F.count("*").alias("documents"), F.sum("payload_bytes").alias("total_bytes")
    )
    return polled.join(stored, keys, "left").fillna(0, ["documents", "total_bytes"])
