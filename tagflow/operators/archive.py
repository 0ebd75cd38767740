"""Raw message archive: one document per log position, with a replay-stable id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.text import utf8_text

ARCHIVE_SCHEMA = "doc_id string, topic string, partition int, offset long, payload string"


def archive_documents(log: DataFrame) -> DataFrame:
    """``doc_id, topic, partition, offset, payload`` per record (copies not yet removed).

    ``doc_id`` is the lower-case hex MD5 of ``'<topic>:<partition>:<offset>'``, so a
    replayed record gets the same id; ``payload`` is the UTF-8 text, null when
    the value is null or not UTF-8.
    """
    key = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return log.select(
        F.md5(F.encode(key, "UTF-8")).alias("doc_id"),
        "topic",
        "partition",
        "offset",
        utf8_text(F.col("value")).alias("payload"),
    )

