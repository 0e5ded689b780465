"""Versioned storage: datasets, fitted state, models and the run log.

    <root>/<version>/<write>/data/split=...   every row once: id, features, label
    <root>/<version>/<write>/...              what was fitted on the way (state, schema)
    <root>/<version>/<write>/published        written last: rows and columns per split
    <root>/<version>/<write>/<model>/<write>  models of these data, published the same way
    <root>/runs                               append-only run log

Every write has a folder of its own, named by its time. It counts from the moment its small
``published`` table is there, and then replaces the one before it. So a reader sees the whole old
version or the whole new one, also when a write fails half-way. Replaced and failed writes stay
until the storage's own clean-up removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staywise.operators.encoders import qcol
from staywise.session import path_exists

DATASETS = ["X_train", "X_test", "y_train", "y_test", "processed"]
SPLITS = ["train", "test"]
RUN_SCHEMA = ("run_name string, model string, version string, params map<string,string>, "
              "metrics map<string,double>, logged_at timestamp")
PUBLISHED_SCHEMA = "folder string, split string, rows bigint, columns int"


@dataclass(frozen=True)
class Published:
    """A finished write: its folder, and rows and columns per split if it holds data."""
    path: str
    sizes: dict[str, tuple[int, int]]

    def datasets(self) -> dict[str, tuple[int, int]]:
        """Rows and columns of each dataset that ``read_dataset`` knows."""
        (train, width), (test, _) = (self.sizes[s] for s in SPLITS)
        return {"X_train": (train, width - 1), "X_test": (test, width - 1), "y_train": (train, 2),
                "y_test": (test, 2), "processed": (train + test, width)}


def new_write(root: str, name: str) -> str:
    """A new folder for one write of ``name``; later writes sort behind earlier ones."""
    now = datetime.now(timezone.utc)
    return f"{root.rstrip('/')}/{name}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, path: str, sizes: dict[str, tuple[int, int]] | None = None) -> Published:
    """Make a finished write the current one."""
    rows = [(path.rsplit("/", 1)[1], s, *size) for s, size in (sizes or {"": (0, 0)}).items()]
    # One file, which Spark moves into place when it is complete.
    spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1).write.parquet(f"{path}/published")
    return Published(path, sizes or {})


def current(spark: SparkSession, root: str, name: str) -> Published:
    """The newest published write of ``name``; none is an error."""
    base = f"{root.rstrip('/')}/{name}"
    try:
        rows = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{base}/*/published")
        newest = rows.where(F.col("folder") == rows.agg(F.max("folder")).first()[0]).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = []
    if not newest:
        raise FileNotFoundError(f"version {name!r} does not exist under {root}")
    return Published(f"{base}/{newest[0]['folder']}", {r["split"]: (r["rows"], r["columns"]) for r in newest if r["split"]})


def write_data(processed: DataFrame, path: str) -> dict[str, tuple[int, int]]:
    """Store rows in a folder per ``split``; return rows and columns (without ``split``) of each.

    Rows are counted while they are written.
    """
    seen = Observation("written")
    counted = processed.observe(seen, *(F.count_if(F.col("split") == s).alias(s) for s in SPLITS))
    counted.write.partitionBy("split").parquet(f"{path}/data")
    return {s: (seen.get[s] or 0, len(processed.columns) - 1) for s in SPLITS}


def read_data(spark: SparkSession, write: Published) -> DataFrame:
    """Every row of a write with its ``split``; a filter on ``split`` reads only that folder."""
    return spark.read.parquet(f"{write.path}/data")


def read_split(spark: SparkSession, root: str, version: str) -> DataFrame:
    """All rows of a version: id, features, label and split."""
    return read_data(spark, current(spark, root, version))


def read_dataset(spark: SparkSession, write: Published, name: str, label: str, key: str = "id") -> DataFrame:
    """``X_train``, ``X_test`` (features and id), ``y_train``, ``y_test`` (id and label) or ``processed``."""
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; known are {', '.join(DATASETS)}")
    data = read_data(spark, write)
    if name == "processed":
        return data.drop("split")
    kind, split = name.split("_")
    part = data.where(F.col("split") == split).drop("split")
    return part.drop(qcol(label)) if kind == "X" else part.select(qcol(key), qcol(label))


def split_alignment(spark: SparkSession, write: Published, label: str, key: str = "id") -> DataFrame:
    """Per split: feature rows, label rows, and feature rows whose id has exactly one label."""
    by_id = read_data(spark, write).groupBy("split", key).agg(F.count("*").alias("rows"), F.count(qcol(label)).alias("labels"))
    return by_id.groupBy("split").agg(F.sum("rows").alias("rows"), F.sum("labels").alias("labels"),
                                      F.sum(F.when(F.col("labels") == 1, F.col("rows")).otherwise(0)).alias("matched"))


def append_run(spark: SparkSession, root: str, run_name: str, model: str, version: str,
               params: dict[str, str], metrics: dict[str, float]) -> None:
    """Append one record to the run log; earlier records are never touched."""
    row = [(run_name, model, version, {k: str(v) for k, v in params.items()},
            {k: float(v) for k, v in metrics.items()})]
    df = spark.createDataFrame(row, "run_name string, model string, version string, "
                                    "params map<string,string>, metrics map<string,double>")
    df.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(
        f"{root.rstrip('/')}/runs")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/runs"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.parquet(path)
