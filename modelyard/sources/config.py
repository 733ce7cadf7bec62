"""Read configuration files in JSON, TOML or YAML."""

from __future__ import annotations

import json
import tomllib
from typing import Any

from pyspark.sql import SparkSession

from modelyard.errors import InvalidInput
from modelyard.sources import files


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise InvalidInput(
            "reading YAML needs PyYAML; JSON and TOML work without it"
        ) from error
    return yaml.safe_load(text)


_PARSERS = {
    "json": json.loads,
    "toml": tomllib.loads,
    "yaml": _parse_yaml,
    "yml": _parse_yaml,
}


def read_section(spark: SparkSession, path: str, section: str) -> Any:
    """Read a top-level section of a configuration file, inferring the format from the file extension."""
    parse = _PARSERS.get(path.rpartition(".")[2].lower())
    if parse is None:
        raise InvalidInput(f"{path} must end in one of: {', '.join(_PARSERS)}")
    if not files.exists(spark, path):
        raise InvalidInput(f"{path} does not exist")
    config = parse(files.read_text(spark, path))
    if not isinstance(config, dict) or section not in config:
        raise InvalidInput(f"{path} has no section {section!r}")
    return config[section]
