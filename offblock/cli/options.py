"""CLI option definitions, as keyword arguments for ``argparse``."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from typing import Any, get_args

from offblock.cli.catalog import QUERIES, REPORTS, STREAMS
from offblock.plans.rebuild import STAGE_NAMES
from offblock.sources.feeds import NullKeys

# Options that point to a directory of tables. Commands receive each one as a Store.
STORE_OPTIONS = {
    "staging": "folder of the staging tables",
    "warehouse": "folder of the star schema",
    "marts": "folder of the marts",
    "model": "folder of the delay model and its metrics",
    "output": "folder for the tables that this command writes",
}


def _read_json_file(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


OPTIONS: dict[str, dict[str, Any]] = {
    **{
        name: {"help": help_text, "metavar": "DIR"}
        for name, help_text in STORE_OPTIONS.items()
    },
    "source": {"help": "the input file or folder"},
    "flights": {"help": "the flights feed"},
    "cancellations": {"help": "the feed of cancellation and diversion notices"},
    "weather": {"help": "the weather feed"},
    "airports": {"help": "the airport master feed"},
    "headers": {
        "help": 'JSON file of accepted header names, like {"weather": {"tavg": ["TEMP"]}}',
        "type": _read_json_file,
    },
    "date_format": {"help": "a further date pattern to accept, like M/d/yyyy"},
    "null_keys": {
        "help": "drop rows with a missing identifier, or keep them under a placeholder",
        "choices": get_args(NullKeys),
    },
    "may_be_empty": {
        "help": "columns that the feeds are known not to fill",
        "nargs": "+",
    },
    "allow_empty": {
        "help": "load even if there are no flights",
        "action": "store_true",
    },
    "stage": {"help": "run only this stage", "choices": STAGE_NAMES},
    "report": {"help": "one of: %(choices)s", "choices": REPORTS, "metavar": "NAME"},
    "start": {
        "help": "first day, YYYY-MM-DD; default: no limit",
        "type": date.fromisoformat,
    },
    "end": {
        "help": "last day, YYYY-MM-DD; default: no limit",
        "type": date.fromisoformat,
    },
    "airport": {"help": "the departure airport"},
    "airline": {"help": "the airline"},
    "late_minutes": {"help": "delay from which a flight counts as late", "type": float},
    "sort_by": {"help": "dep_delay, delay_rate or cxl_rate"},
    "save": {
        "help": "write all rows to this new folder instead of showing the first ones"
    },
    "save_format": {
        "help": "format of the saved rows",
        "choices": ("parquet", "csv", "json"),
    },
    "one_in": {"help": "keep one in this many flights", "type": int},
    "threshold": {"help": "deviations beyond which a day is anomalous", "type": float},
    "window": {"help": "days in the rolling window", "type": int},
    "min_days": {"help": "days that a window needs", "type": int},
    "min_flights": {"help": "flights that a day needs to be assessed", "type": int},
    "validation_share": {"help": "share of the flights to hold back", "type": float},
    "seed": {"help": "seed of the random draws", "type": int},
    "limit": {"help": "use a random draw of at most this many flights", "type": int},
    "slot": {"help": "the departure slot, such as Morning"},
    "tavg": {"help": "mean temperature in degrees Celsius", "type": float},
    "prcp": {"help": "precipitation in millimetres", "type": float},
    "wspd": {"help": "wind speed in km/h", "type": float},
    "departures": {"help": "departures from the airport in the same slot", "type": int},
    "name": {
        "help": "a query from list-queries",
        "choices": QUERIES,
        "metavar": "NAME",
    },
    "data": {
        "help": "folder with the input tables as <name>.parquet",
        "metavar": "DIR",
    },
    "table": {"help": "the table to keep current", "choices": STREAMS},
    "interval": {
        "help": "keep running at this pace, like '1 minute'; default: catch up and stop"
    },
    "file_format": {
        "help": "format of the landing files",
        "choices": ("parquet", "csv"),
    },
    "files_per_batch": {"help": "most files in one batch", "type": int},
}
