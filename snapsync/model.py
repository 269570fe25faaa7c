"""Run context, table schemas and declared widths.

Every job in the library is a pure function of its input DataFrames plus one
``RunContext``; the context is the only place that carries the run id, run
time and load date, so that all stages of one daily load agree on them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
L = T.LongType()


def _schema(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type"`` text."""
    types = {"string": S, "int": I, "double": D, "boolean": B, "bigint": L,
             "timestamp": T.TimestampType(), "binary": T.BinaryType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, types[typ], True))
    return T.StructType(fields)


# Payment staging: the fixed 14-field staging record (also the Avro record).
REGISTRY_STAGING = _schema(
    "vd string, po int, sm double, pm int, d string, hash string, hash_dc string, "
    "table_name string, hash_table string, snapshot int, creation_date string, "
    "deleted_flag boolean, system_id string, date string")

# Payment change log and duplicate report (the report is stored with a date partition too).
REGISTRY_DELTA = _schema(
    "dws_job string, dws_act string, insert_date string, vd string, po int, sm double, "
    "pm int, d string, hash string, table_name string, hash_table string, hash_dc string, "
    "date string")

# Payment current state.
REGISTRY_MIRROR = _schema(
    "dws_job string, deleted_flag string, insert_date string, vd string, po int, sm double, "
    "pm int, d string, hash string, table_name string, hash_table string, hash_dc string")

# Recipient staging, in stored column order.
RECEIVER_STAGING = _schema(
    "gn string, nm_f string, nm_i string, nm_o string, dc string, ad string, hash string, "
    "table_name string, hash_table string, hash_dc string, snapshot int, "
    "creation_date string, deleted_flag boolean, date string, system_id string")

# Recipient change log.
RECEIVER_DELTA = _schema(
    "nk string, dws_job string, dws_act string, dws_uniact string, insert_date string, "
    "deleted_flag string, default_flag string, gn string, nm_f string, nm_i string, "
    "nm_o string, dc string, ad string, hash string, table_name string, hash_table string, "
    "hash_dc string, date string")

# Recipient survivor report.
RECEIVER_DOUBLE = _schema(
    "dws_job string, insert_date string, effective_flag boolean, algorithm_ncode int, "
    "nk string, deleted_flag string, default_flag string, gn string, nm_f string, "
    "nm_i string, nm_o string, dc string, ad string, hash string, table_name string, "
    "hash_table string, hash_dc string, date string")

# Recipient current state.
RECEIVER_MIRROR = _schema(
    "nk string, dws_job string, deleted_flag string, default_flag string, "
    "insert_date string, gn string, nm_f string, nm_i string, nm_o string, dc string, "
    "ad string, hash string, table_name string, hash_table string, hash_dc string")

# Surrogate key to document link.
RECEIVER_KEY_LINK = _schema("nk string, hash_dc string, dws_job string, insert_date string")

# Landing zone: one row per delivered file.
LANDING_FILES = _schema("file_id bigint, file_name string, landed_at timestamp, content binary")

# Run log.
LOAD_RUNS = _schema(
    "dws_job string, load_date string, started_at timestamp, finished_at timestamp, "
    "status string, stage string")

# Columns that hold pseudonyms, in all payment and recipient tables.
PSEUDONYMS = ("hash", "hash_dc")

# Declared widths of the recipient tables (varchar(n) in the warehouse DDL).
RECEIVER_WIDTHS = {
    "staging": {"gn": 20, "nm_f": 100, "nm_i": 100, "nm_o": 100, "dc": 500, "ad": 500,
                "hash": 500, "table_name": 500, "hash_table": 500, "hash_dc": 500,
                "creation_date": 20, "date": 20, "system_id": 20},
    "delta": {"nk": 100, "dws_job": 100, "dws_act": 8, "dws_uniact": 8, "insert_date": 20,
              "deleted_flag": 8, "default_flag": 8, "gn": 20, "nm_f": 100, "nm_i": 100,
              "nm_o": 100, "dc": 500, "ad": 500, "hash": 500, "table_name": 200,
              "hash_table": 500, "hash_dc": 500, "date": 20},
    "double": {"dws_job": 100, "insert_date": 20, "nk": 100, "deleted_flag": 8,
               "default_flag": 8, "gn": 20, "nm_f": 100, "nm_i": 100, "nm_o": 100,
               "dc": 200, "ad": 500, "hash": 200, "table_name": 200, "hash_table": 200,
               "hash_dc": 200},
    "mirror": {"nk": 100, "dws_job": 100, "deleted_flag": 8, "default_flag": 8,
               "insert_date": 20, "gn": 20, "nm_f": 100, "nm_i": 100, "nm_o": 100,
               "dc": 500, "ad": 500, "hash": 500, "table_name": 200, "hash_table": 500,
               "hash_dc": 500},
}

# Constants stamped on every staged record.
SNAPSHOT = 2
SYSTEM_ID = "pension_src"

# Made-up salt of the sample tables; real runs pass their own secret salt.
SAMPLE_SALT = "test-salt"


@dataclass(frozen=True)
class RunContext:
    """One daily run: its id, its wall-clock time as text and the load date.

    ``run_ts`` is ``yyyy-MM-dd HH:mm:ss`` local business time and ``load_date`` is
    ``yyyy-MM-dd``; both are plain text so that text order is time order and
    nothing downstream depends on the session time zone.
    """

    job_id: str
    run_ts: str
    load_date: str

    @classmethod
    def for_date(cls, load_date: str, job_id: str | None = None,
                 time_of_day: str = "06:00:00") -> "RunContext":
        """The conventional context of a scheduled load: ``job-<date>`` at 06:00."""
        return cls(job_id or f"job-{load_date}", f"{load_date} {time_of_day}", load_date)

    @classmethod
    def at(cls, now_utc: datetime, zone: str = "Europe/Moscow",
           job_id: str | None = None) -> "RunContext":
        """The context of a run started at ``now_utc``: local wall time, a fresh UUID run id.

        The load date is the local calendar date of the run; the files it picks
        are those dated the day before (see ``sources.landing.manifest``).
        """
        local = now_utc.astimezone(timezone.utc).astimezone(ZoneInfo(zone))
        return cls(job_id or str(uuid.uuid4()), local.strftime("%Y-%m-%d %H:%M:%S"),
                   local.strftime("%Y-%m-%d"))


def shift_date(iso: str, days: int) -> str:
    """``yyyy-MM-dd`` text shifted by a number of days."""
    return (date.fromisoformat(iso) + timedelta(days=days)).isoformat()


def yymmdd(iso: str) -> str:
    """``yyyy-MM-dd`` text written as ``yyMMdd``, the file-name date format."""
    return datetime.strptime(iso, "%Y-%m-%d").strftime("%y%m%d")
