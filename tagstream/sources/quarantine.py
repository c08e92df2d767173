"""Strict ingestion: write valid messages to a table and quarantine the rest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.operators.messages import screen
from tagstream.schemas import MESSAGE_FIELDS
from tagstream.sources.storage import save

_OFFSET_COLUMNS = ("partition_id", "msg_offset")


class RejectedMessagesError(RuntimeError):
    """Raised when messages fail validation and rejections are not allowed."""


@dataclass(frozen=True)
class ValidatedMessages:
    """The decoded ``accepted`` messages, and the ``rejected`` ones with their raw payloads."""

    accepted: DataFrame
    rejected: DataFrame


def validate_and_write_messages(
    messages: DataFrame, output: str, fail: bool = False
) -> ValidatedMessages:
    """Write each message to ``output/messages/outcome=accepted`` or ``=rejected``, in one pass.

    If ``fail`` is set, any rejection raises an error after the quarantine has been written.
    """
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    validated = screen(messages, *_OFFSET_COLUMNS).withColumn("outcome", outcome)
    stored = save(validated, f"{output}/messages", "outcome")
    accepted = stored.filter("outcome = 'accepted'").select(
        *_OFFSET_COLUMNS, *MESSAGE_FIELDS
    )
    rejected = stored.filter("outcome = 'rejected'").drop("outcome", *MESSAGE_FIELDS)
    if fail and (n_rejected := rejected.count()):
        raise RejectedMessagesError(
            f"{n_rejected} rejected messages are in {output}/messages"
        )
    return ValidatedMessages(accepted, rejected)
