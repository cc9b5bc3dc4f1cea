"""Run settings of a job, read from the Spark session.

| Setting | Meaning | When unset |
| --- | --- | --- |
| ``spark.loanwise.outputRoot`` | Folder that receives the output zones | ``<spark.checkpoint.dir>/loanwise``, else ``<spark.sql.warehouse.dir>/loanwise`` |
| ``spark.loanwise.database`` | Catalog database of the published tables | ``loanwise`` |
| ``spark.loanwise.asOf`` | The run's as-of time, stamped as ``ingest_date`` | The latest ``extract_ts`` of the input, to the second, in UTC |
| ``spark.loanwise.policy`` | Parameter set of ``scoring_policies`` that the batch jobs score with | The job's own default |

Outputs of different inputs go to different sub-folders of the root, so runs over
two inputs in one session never overwrite each other.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.sources.tables import read_extract

OUTPUT_ROOT = "spark.loanwise.outputRoot"
DATABASE = "spark.loanwise.database"
AS_OF = "spark.loanwise.asOf"
POLICY = "spark.loanwise.policy"
DEFAULT_DATABASE = "loanwise"


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, else the warehouse folder."""
    folder = _setting(spark, "spark.checkpoint.dir")
    if folder is None:
        folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def source_tag(source_dir: str) -> str:
    """Folder name for one input: its base name plus a hash of its full path."""
    full = source_dir if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", source_dir) else os.path.abspath(source_dir)
    digest = hashlib.sha256(full.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(full.rstrip('/')) or 'input'}-{digest}"


def output_root(spark: SparkSession, source_dir: str) -> str:
    base = _setting(spark, OUTPUT_ROOT) or f"{shared_folder(spark)}/loanwise"
    return f"{base.rstrip('/')}/{source_tag(source_dir)}"


def latest_extract_time(extract: DataFrame) -> str | None:
    """The latest extraction time as UTC text, to the second: a deterministic
    default as-of that does not depend on the session's time zone."""
    micros = extract.agg(F.unix_micros(F.max("extract_ts")).alias("t")).first().t
    if micros is None:
        return None
    moment = datetime.datetime.fromtimestamp(micros // 1_000_000, tz=datetime.timezone.utc)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


@dataclass
class JobContext:
    """Where a job reads, where it writes, and its as-of time."""

    spark: SparkSession
    source_dir: str
    root: str
    database: str = DEFAULT_DATABASE
    as_of_value: str | None = None
    _as_of_resolved: bool = field(default=False, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession, source_dir: str) -> JobContext:
        return cls(
            spark=spark,
            source_dir=source_dir,
            root=output_root(spark, source_dir),
            database=_setting(spark, DATABASE) or DEFAULT_DATABASE,
            as_of_value=_setting(spark, AS_OF),
            _as_of_resolved=_setting(spark, AS_OF) is not None,
        )

    @property
    def policy(self) -> str | None:
        """Name of the scoring policy chosen for the session."""
        return _setting(self.spark, POLICY)

    @property
    def as_of(self) -> str | None:
        if not self._as_of_resolved:
            self.as_of_value = latest_extract_time(read_extract(self.spark, self.source_dir))
            self._as_of_resolved = True
        return self.as_of_value

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"
