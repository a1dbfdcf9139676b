"""The alerts table. Downstream email or messaging services consume its new versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillworks.operators.executions import build_execution_alerts
from tillworks.storage.tables import LogTable
from tillworks.storage.warehouse import Warehouse

ALERT_TEXT_SCHEMA = "alert_type string, subject string, message string"


def append_new_alerts(
    table: LogTable, alerts: DataFrame, once_per: Sequence[str]
) -> None:
    """Append alerts, deduplicating against existing rows on the ``once_per`` columns."""
    table.append(alerts.join(table.read(), list(once_per), "left_anti"))


def alert_on_executions(warehouse: Warehouse, execution_log: DataFrame) -> LogTable:
    """Record one alert per unhealthy execution in a scheduler log. Rescanning the log is idempotent."""
    table = warehouse.log(
        "execution_alerts",
        f"execution_id bigint, storefront string, {ALERT_TEXT_SCHEMA}",
    )
    append_new_alerts(
        table, build_execution_alerts(execution_log), once_per=["execution_id"]
    )
    return table
