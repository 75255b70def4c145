"""Configure a :class:`Deployment` from a TOML file; see the ``examples`` folder.

``${NAME}`` in a string value expands to that environment variable, keeping credentials out of
the file.
"""

import os
import re
import tomllib
from collections.abc import Callable, Mapping
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from loamwatch.deployment import CONSOLE_ROWS, Deployment
from loamwatch.functions.rules import Range, Rules
from loamwatch.models.additive import AdditiveModel
from loamwatch.models.plant_stress import as_anomaly_model
from loamwatch.models.scoring import hot_dry_rule
from loamwatch.sinks.delta import DeltaStore
from loamwatch.sinks.jdbc import JdbcStore
from loamwatch.sinks.parquet import ParquetStore
from loamwatch.sinks.topics import FolderBroker, KafkaBroker
from loamwatch.sources.streams import KafkaSource, ParquetSource
from loamwatch.streaming.runner import QueryRunner

# Supported `kind` values per section. The section's other keys are passed to the constructor.
_CONNECTOR_TYPES = {
    "source": {"kafka": KafkaSource, "parquet": ParquetSource},
    "topics": {"kafka": KafkaBroker, "parquet": FolderBroker},
    "lake": {"delta": DeltaStore, "parquet": ParquetStore},
    "warehouse": {"jdbc": JdbcStore, "delta": DeltaStore, "parquet": ParquetStore},
}
_SECTIONS = {*_CONNECTOR_TYPES, "stream", "rules"}


class SettingsError(ValueError):
    """Raised when a setting is missing or unrecognized, or uses an unset environment variable."""


def read_settings(path: str | Path) -> dict[str, Any]:
    """Parse a settings file and expand its environment variables."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown := sorted(settings.keys() - _SECTIONS):
        raise SettingsError(
            f"unknown sections {unknown}; there are {sorted(_SECTIONS)}"
        )
    return _expand_env_vars(settings)


def build_deployment(spark: SparkSession, settings: Mapping[str, Any]) -> Deployment:
    """Build a deployment from :func:`read_settings` output without connecting to any service."""
    thresholds = {
        name: Range(*value) if isinstance(value, list) else value
        for name, value in settings.get("rules", {}).items()
    }
    return Deployment(
        spark,
        source=_build_connector(settings, "source"),
        broker=_build_connector(settings, "topics", spark),
        lake=_build_connector(settings, "lake", spark),
        warehouse=_build_connector(settings, "warehouse", spark),
        rules=_call_factory("rules", Rules, **thresholds),
        **_call_factory(
            "stream", _build_stream_options, spark, **settings.get("stream", {})
        ),
    )


def _build_stream_options(
    spark: SparkSession,
    checkpoints: str,
    interval_seconds: float | None = None,
    lateness_minutes: float = 60,
    clock_lead_minutes: float | None = None,
    model: str | None = None,
    console_rows: int = CONSOLE_ROWS,
    decode_once: bool = False,
) -> dict[str, Any]:
    interval = None if interval_seconds is None else timedelta(seconds=interval_seconds)
    clock_lead = (
        None if clock_lead_minutes is None else timedelta(minutes=clock_lead_minutes)
    )
    return {
        "runner": QueryRunner(checkpoints, interval),
        "lateness": timedelta(minutes=lateness_minutes),
        "clock_lead": clock_lead,
        "model": (
            as_anomaly_model(AdditiveModel.load(spark, model))
            if model
            else hot_dry_rule
        ),
        "console_rows": console_rows,
        "decode_once": decode_once,
    }


def _build_connector(settings: Mapping[str, Any], section: str, *args: object) -> Any:
    options = dict(settings.get(section, {}))
    connector_types = _CONNECTOR_TYPES[section]
    kind = options.pop("kind", None)
    if kind not in connector_types:
        raise SettingsError(
            f"[{section}] needs a kind out of {sorted(connector_types)}"
        )
    return _call_factory(section, connector_types[kind], *args, **options)


def _call_factory(
    section: str, factory: Callable[..., Any], /, *args: object, **kwargs: object
) -> Any:
    try:
        return factory(*args, **kwargs)
    except TypeError as exc:
        raise SettingsError(f"[{section}]: {exc}") from exc


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise SettingsError(f"the environment variable {match[1]} is not set")
    return os.environ[match[1]]
