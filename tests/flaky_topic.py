"""A topic that injects failures for testing delivery recovery."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.sources.topics import FolderTopic, SendError


@dataclass(frozen=True)
class FlakyTopic(FolderTopic):
    """Fails a producer's 1st, 2nd, 4th, 8th, ... attempt after writing the first half of it."""

    def publish(self, messages: DataFrame) -> None:
        """Publish ``messages (attempt_id, pos, value)`` up to the first injected failure."""
        attempt_id = F.col("attempt_id")
        failing_attempts = (
            messages.filter(F.bit_count(attempt_id + 1) == 1)
            .groupBy("attempt_id")
            .count()
        )
        first_failure = failing_attempts.orderBy("attempt_id").first()
        if first_failure is None:
            super().publish(messages)
            return
        failing_id, batch_size = first_failure
        in_partial_write = (attempt_id == failing_id) & (F.col("pos") < batch_size // 2)
        super().publish(messages.filter((attempt_id < failing_id) | in_partial_write))
        raise SendError(
            f"only {batch_size // 2} of {batch_size} messages were taken", failing_id
        )
