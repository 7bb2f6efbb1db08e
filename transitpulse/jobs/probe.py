"""Profile landed documents: branch presence, schema and sample journeys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from transitpulse.plans.profiling import (
    count_branch_presence,
    get_first_journeys,
    profile_members,
    summarize_documents,
    schema_tree,
)
from transitpulse.settings import require_settings
from transitpulse.sinks.tables import OutputTable
from transitpulse.workspace import materialize


@dataclass(frozen=True)
class ProbeReport:
    """Profiling results: document and entry counts per branch, JSON fields with their types, and sample journeys."""

    branches: DataFrame
    members: DataFrame
    samples: DataFrame

    @property
    def schema_tree(self) -> DataFrame:
        return schema_tree(self.members)

    @property
    def top_level_members(self) -> DataFrame:
        return self.schema_tree.filter("depth = 0").select(
            "field_path", "json_types", "occurrences"
        )


def probe_documents(documents: DataFrame, report_root: str) -> ProbeReport:
    """Profile `documents` and save the results as tables. A missing root or branch is reported without raising."""
    require_settings(output_root=report_root)
    summaries = materialize(summarize_documents(documents))
    return ProbeReport(
        branches=_save_finding(
            count_branch_presence(summaries), f"{report_root}/branches"
        ),
        members=_save_finding(profile_members(documents), f"{report_root}/members"),
        samples=_save_finding(get_first_journeys(summaries), f"{report_root}/samples"),
    )


def _save_finding(df: DataFrame, path: str) -> DataFrame:
    table = OutputTable(df.sparkSession, path)
    table.replace_all(df)
    return table.read()
