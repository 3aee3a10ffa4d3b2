"""Session helpers: building a session and state folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PARTITIONS = 100


def build_session(master: str = "local[*]", app_name: str = "slotflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Times are handled in UTC, adaptive execution is on (partition coalescing and
    skew-join splitting), and the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB, whose share of an executor's memory is bounded."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")


@contextmanager
def bounded_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Deal the state of streams first started inside into ``STATE_PARTITIONS`` at most, or one for each core if these are more.

    Each task that updates state sends the driver a measure for every state partition, so what the driver receives in a
    batch grows with the square of their number.  A restarted stream keeps the number in its checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


_LOCAL_STATE: dict[str, str] = {}


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written intermediates.

    On a cluster this is ``spark.checkpoint.dir`` as configured for the session
    (or the context's checkpoint folder).  Only when neither is set (a local
    run or a test) a private folder is created once per application and used
    as the context's checkpoint folder, so later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    app = sc.applicationId
    if app not in _LOCAL_STATE:
        _LOCAL_STATE[app] = tempfile.mkdtemp(prefix="slotflow-state-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_LOCAL_STATE[app])
    return _LOCAL_STATE[app]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the state root for one run of a job."""
    return os.path.join(state_root(spark).rstrip("/"), job, uuid.uuid4().hex)


def ship_by_value(*modules) -> None:
    """Serialize functions of ``modules`` by value when they run inside Python workers.

    Executors then need no installed copy of this package for the few
    operators that run Python per batch (``mapInPandas``).
    """
    from pyspark import cloudpickle
    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
