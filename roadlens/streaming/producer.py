"""The roadside producer as a stream: judge passages and send each as one hub message.

Judging and encoding are stateless, so every passage is sent exactly once per
checkpointed run, late passages included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadlens.config import DEFAULT_RULES, EnforcementRules
from roadlens.operators.rules import enrich
from roadlens.sources.messages import to_messages
from roadlens.sources.sinks import stream_messages


def passage_messages(passages: DataFrame, rules: EnforcementRules = DEFAULT_RULES) -> DataFrame:
    """Judged passages encoded as JSON messages in column `value` (local time with offset)."""
    return to_messages(enrich(passages, rules), rules.time_zone)


def start_producer(
    passages: DataFrame,
    sink_format: str,
    checkpoint: str,
    path: str | None = None,
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
    rules: EnforcementRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Stream judged passages to a message sink (`kafka` with its options) or a `text` folder."""
    return stream_messages(passage_messages(passages, rules), sink_format, checkpoint, path, options, trigger)
