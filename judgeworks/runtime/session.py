"""SparkSession creation and temporary config overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Reports often group by the join key right after a join. AQE only splits the skewed
    # partitions of such a join if it is allowed to add an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_lock = threading.Lock()
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def build_session(app_name: str = "judgeworks") -> SparkSession:
    """Return a session, applying library defaults for configs not set through ``spark-submit``."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONF.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session-wide SQL configs, restoring them when the block exits."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, str(value)))
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override one config, tracking all active overrides because threads can exit in any order."""
    token = object()
    with _lock:
        overrides = _active_overrides.setdefault(
            (spark, key), {"original": spark.conf.get(key, None)}
        )
        overrides[token] = value
    try:
        spark.conf.set(key, value)
        yield
    finally:
        with _lock:
            del overrides[token]
            *earlier_values, latest_value = overrides.values()
            if not earlier_values:
                del _active_overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)
