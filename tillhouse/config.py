"""Deployment configuration, loaded from a TOML file such as ``examples/shop.toml``."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Self

from tillhouse.entities import ENTITY_BY_NAME, Entity
from tillhouse.plans.elt import DEFAULT_OPTIONS, EltOptions
from tillhouse.plans.reports import RevenueBasis
from tillhouse.sources.rest import TIMEOUT_SECONDS, Endpoint


class ConfigError(ValueError):
    """Raised when the configuration file is unreadable or invalid."""


@dataclass(frozen=True)
class Config:
    """Source and destination settings. Folders may be on any file system that Spark can access."""

    warehouse_folder: str
    landing_folder: str
    endpoints: Sequence[Endpoint] = ()
    database: str = "shop"
    timeout_seconds: float = TIMEOUT_SECONDS
    fetch_tasks: int | None = None
    options: EltOptions = DEFAULT_OPTIONS
    spark: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str | Path) -> Self:
        try:
            settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            endpoints = [
                _parse_endpoint(**entry) for entry in settings.pop("endpoints", [])
            ]
            options = _parse_elt_options(**settings.pop("options", {}))
            return cls(**settings, endpoints=endpoints, options=options)
        except (OSError, TypeError, ValueError) as error:
            raise ConfigError(f"{path}: {error}") from error


def _entity(name: str) -> Entity:
    if name not in ENTITY_BY_NAME:
        raise ValueError(
            f"unknown entity {name!r}; choose from {', '.join(ENTITY_BY_NAME)}"
        )
    return ENTITY_BY_NAME[name]


def _parse_endpoint(entity: str, **settings: Any) -> Endpoint:
    return Endpoint(_entity(entity), **settings)


def _parse_elt_options(
    revenue: str = RevenueBasis.CART,
    required: Mapping[str, list[str]] | None = None,
    **flags: bool,
) -> EltOptions:
    required_columns = {
        _entity(name): columns for name, columns in (required or {}).items()
    }
    for entity, columns in required_columns.items():
        if unknown_columns := set(columns) - entity.mapping.keys():
            raise ValueError(
                f"{entity.table} has no loaded column {', '.join(sorted(unknown_columns))}"
            )
    return EltOptions(RevenueBasis(revenue), required=required_columns, **flags)
