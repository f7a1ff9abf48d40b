"""SparkSession setup for the CLI. Library functions use the session of their input DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "cardsieve",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for each of the hundreds of expressions in a wide plan slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch exceeds the default codegen cache size of 100 classes, which would force recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one. Settings from `spark-submit` take precedence over `DEFAULTS`."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    conf_overrides = dict(overrides or {})
    # Launch or attach to the JVM first, since spark-submit settings are only visible once it is running.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list({**DEFAULTS, **conf_overrides}.items()))
    )
    conf = SparkConf().setAll(list(conf_overrides.items()))
    for name, value in DEFAULTS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
