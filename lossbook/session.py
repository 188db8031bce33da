"""Spark session setup for the CLI, and concurrent execution of independent jobs."""

from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock, Semaphore
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

# By default, Spark keeps all streaming state on the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings only affect performance. Results are the same on any session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # With isolation, executors make a remote lookup for each candidate class name during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    # 1 MB of feed data is about 100,000 rows, and cleaning them costs more than opening a file.
    "spark.sql.files.openCostInBytes": "1m",
    # Listing a few years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    **ROCKSDB_STATE_CONF,
    # Spark regenerates the plan description for listeners after every query stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Spark otherwise keeps a finished query's shuffle files until its plan is garbage collected. Use
# this for steps that run one action per DataFrame; a second action would repeat the shuffle.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark sizes tasks by compressed bytes. Narrow rows need ten times that much memory in a sort or
# aggregation, so tasks at the default 128 MB and 64 MB sizes would spill.
SMALL_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# AQE coalesces shuffle partitions but never increases their number beyond the initial count.
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_default_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_conf_lock = Lock()


def create_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``conf``."""
    builder = SparkSession.builder.appName("lossbook")
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings in ``conf`` that are not already set on the session.

    Contexts may overlap, including across threads. Keys are reference counted, so the first value
    set stays in effect until the last context using that key exits.
    """
    with _default_conf_lock:
        acquired_keys = [
            k
            for k in conf
            if _default_conf_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in acquired_keys:
            if not _default_conf_ref_counts[spark, key]:
                spark.conf.set(key, conf[key])
            _default_conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _default_conf_lock:
            for key in acquired_keys:
                _default_conf_ref_counts[spark, key] -= 1
                if not _default_conf_ref_counts[spark, key]:
                    del _default_conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    after: Callable[[Item], Container[Item]] = lambda item: (),
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use idle cores.

    The jobs inherit the caller's job group and tags. The first failure is raised after all
    jobs have finished.

    Args:
        after: Returns an item's dependencies: earlier items that must succeed before it starts.
    """
    items = list(items)
    semaphore = Semaphore(MAX_CONCURRENT_JOBS)

    def run_job(
        item: Item, upstream_futures: list[Future], target: Callable[[Item], Result]
    ) -> Result:
        for future in upstream_futures:
            future.result()
        with semaphore:
            return target(item)

    jobs: list[tuple[Item, Future]] = []
    with ThreadPoolExecutor(len(items) or 1) as pool:
        for item in items:
            dependencies, target = after(item), inheritable_thread_target(spark)(action)
            upstream_futures = [
                future for prior_item, future in jobs if prior_item in dependencies
            ]
            jobs.append((item, pool.submit(run_job, item, upstream_futures, target)))
    return [future.result() for _, future in jobs]
