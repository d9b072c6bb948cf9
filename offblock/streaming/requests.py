"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.model.delay_model import DelayModel
from offblock.model.scoring import RESPONSES, build_responses
from offblock.sources.tables import Store
from offblock.streaming.sinks import Sink
from offblock.streaming.sources import deduplicate_stream


def serve_requests(
    requests: DataFrame, model_store: Store, sink: Sink
) -> list[StreamingQuery]:
    """Append one response per request ID. The model is loaded once, when the stream starts."""
    responses = build_responses(
        deduplicate_stream(requests, "request_id"), DelayModel.load(model_store)
    )
    return [sink.append(responses, RESPONSES)]
