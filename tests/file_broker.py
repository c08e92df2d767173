"""Fake Kafka data source with the connector's columns and options, using a JSONL file per topic."""

import json
import sys
from collections import namedtuple
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import datasource

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Record = namedtuple("Record", "key value topic partition offset timestamp")


def append_records(path, messages):
    """Append ``(offset, partition, timestamp, value)`` messages to a topic's log file."""
    with Path(path).open("a") as log_file:
        for offset, partition, timestamp, value in messages:
            print(
                json.dumps([partition, offset, timestamp.timestamp(), value.decode()]),
                file=log_file,
            )


class TopicLog:
    def __init__(self, options, topic_option):
        assignments = json.loads(options.get("assign", "{}"))
        self.options = options
        self.topic = options.get(topic_option) or next(iter(assignments))
        self.assigned = assignments.get(self.topic)
        self.path = Path(options["kafka.bootstrap.servers"], self.topic)

    def records(self):
        lines = self.path.read_text().splitlines() if self.path.exists() else []
        return [
            Record(
                None,
                value.encode(),
                self.topic,
                *position,
                datetime.fromtimestamp(timestamp, UTC),
            )
            for *position, timestamp, value in map(json.loads, lines)
            if self.assigned is None or position[0] in self.assigned
        ]

    def write(self, rows):
        now = datetime.now(UTC)
        indexed_rows = enumerate(rows, len(self.records()))
        append_records(
            self.path, ((offset, 0, now, value) for offset, (value,) in indexed_rows)
        )
        return datasource.WriterCommitMessage()


class Reader(TopicLog, datasource.DataSourceReader):
    def read(self, partition):
        return iter(self.records())


class StreamReader(TopicLog, datasource.SimpleDataSourceStreamReader):
    """Stream reader whose offsets map each partition id (a string) to the next offset to read."""

    def initialOffset(self):
        """Return the starting offsets, persisting them on first use as the Kafka connector does."""
        offsets_file = self.path.with_suffix(".start")
        if not offsets_file.exists():
            offsets_file.write_text(json.dumps(self._start()))
        return json.loads(offsets_file.read_text())

    def _start(self):
        starting_offsets = self.options.get("startingOffsets", "latest")
        if starting_offsets != "latest":
            return (
                {}
                if starting_offsets == "earliest"
                else json.loads(starting_offsets)[self.topic]
            )
        start_time = float(self.options.get("startingTimestamp", "inf")) / 1000
        recent = [
            r for r in reversed(self.records()) if r.timestamp.timestamp() >= start_time
        ]
        return self._after(self.records()) | {
            str(r.partition): r.offset for r in recent
        }

    def _after(self, records):
        return {str(record.partition): record.offset + 1 for record in records}

    def _from(self, offsets):
        return [
            r for r in self.records() if r.offset >= offsets.get(str(r.partition), 0)
        ]

    def read(self, start):
        batch = self._from(start)[
            : int(self.options.get("maxOffsetsPerTrigger", sys.maxsize))
        ]
        return iter(batch), start | self._after(batch)

    def readBetweenOffsets(self, start, end):
        return iter(
            [record for record in self._from(start) if record not in self._from(end)]
        )


class Writer(TopicLog, datasource.DataSourceWriter):
    pass


class StreamWriter(TopicLog, datasource.DataSourceStreamWriter):
    pass


class FileBroker(datasource.DataSource):
    def schema(self):
        columns = "key binary, value binary, topic string, partition int, offset long"
        return f"{columns}, timestamp timestamp"

    def reader(self, schema):
        return Reader(self.options, "subscribe")

    def simpleStreamReader(self, schema):
        return StreamReader(self.options, "subscribe")

    def writer(self, schema, overwrite):
        return Writer(self.options, "topic")

    def streamWriter(self, schema, overwrite):
        return StreamWriter(self.options, "topic")
