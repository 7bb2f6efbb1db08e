"""Shared job defaults and validation of required settings."""

# Existing dashboards and topic consumers depend on these values.
FEED = "next_departures_global"
FEED_URL = "estimated-timetable?LineRef=ALL"
RAW_ZONE = "/data/pt/raw"
FILE_PREFIX = "feed_"
SUMMARY_TOPIC = "pt.realtime.raw"
VOLUME_MEASUREMENT = "pt_analytics_hourly"
LINE_MEASUREMENT = "pt_line_hourly"
MODE_MEASUREMENT = "pt_mode_hourly"
HEALTH_MEASUREMENT = "pipeline_health"
UNKNOWN_MODE = "UNKNOWN"
POLL_INTERVAL_S = 120
TOP_N = 10


class MissingSetting(ValueError):
    """Raised when a job is started without a required setting."""


def require_settings(**settings: object) -> None:
    """Fail fast with `MissingSetting` if any given setting is None or an empty string."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise MissingSetting(f"missing required setting: {', '.join(missing)}")
