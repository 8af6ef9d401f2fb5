"""Publish pending trades to the stream."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradestrata.functions.text import empty_to_null
from tradestrata.operators.codec import format_trade, json_encode_keyed
from tradestrata.settings import Settings, setting
from tradestrata.sources.messages import send_messages


@dataclass(frozen=True, kw_only=True)
class PublishSettings(Settings):
    """Output settings for published messages and rejected trades."""

    target: str = setting("message folder or Kafka topic")
    rejects_path: str = setting("folder for the trades that have no exchange")
    target_format: str = setting(
        "parquet, orc, json, kafka or another Spark sink", "parquet"
    )
    target_options: Mapping[str, str] | None = setting(
        "options of the Spark writer", None
    )
    target_columns: Mapping[str, str] | None = setting(
        "SQL for each column of the sink", None
    )


def run_publish(outbox: DataFrame, settings: PublishSettings) -> None:
    """Publish trades as JSON keyed by exchange; write those without one to ``rejects_path``."""
    has_key = empty_to_null("exchange").isNotNull()
    outbox.filter(~has_key).write.mode("append").parquet(settings.rejects_path)
    messages = json_encode_keyed(format_trade(outbox.filter(has_key)), "exchange")
    options = settings.target_options
    columns = settings.target_columns
    send_messages(messages, settings.target, settings.target_format, options, columns)
