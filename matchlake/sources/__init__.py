"""Readers of the input tables and of landed CSV lines."""

from matchlake.sources.tables import (
    FIXTURES_SCHEMA, FORECASTS_SCHEMA, LANDING_SCHEMA, ODDS_SCHEMA, UPDATES_SCHEMA,
    SchemaMismatch, read_fixtures, read_forecasts, read_landing_lines, read_odds,
    read_table, read_updates,
)

__all__ = [
    "FIXTURES_SCHEMA", "FORECASTS_SCHEMA", "LANDING_SCHEMA", "ODDS_SCHEMA", "UPDATES_SCHEMA",
    "SchemaMismatch", "read_fixtures", "read_forecasts", "read_landing_lines", "read_odds",
    "read_table", "read_updates",
]
