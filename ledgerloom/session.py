"""Session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that change results or plans: UTC session clock (timestamps are
# zone-less anyway), adaptive execution with skew-join splitting, and
# footer-level MIN/MAX/COUNT answers from Parquet where a plan allows it.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "ledgerloom",
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-changeable recommended settings to a live session."""
    for k, v in RECOMMENDED_CONF.items():
        if k.startswith("spark.sql.") and k != "spark.sql.ui.enabled":
            spark.conf.set(k, v)
