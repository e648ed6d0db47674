"""Structured Streaming over the file drop: each new batch file exactly once.

The landing folder is read as a stream with the XML file source (row tag and
declared schema). The file source's log in the checkpoint records which files
each micro-batch took, so a restart neither reprocesses nor skips a file, and
a file always falls whole into one micro-batch. Every entity's rows of a batch
are computed once, files holding a corrupt record
are quarantined by path, and the rows of the other files are exploded into the
``stream_batch=<id>`` partition of every table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..model import Mapping
from ..operators.shred import with_root_key
from ..plans.batch import StagedTables, with_entity_rows
from ..plans.files import split_files
from ..policy import policy_mapping
from ..session import session_like
from ..sources.messages import CORRUPT, parse_options, with_corrupt_field
from ..sources.sinks import write_table
from .messages import BATCH, kept, start_with_trigger

# By default Spark lists each folder in a task of its own, again for every batch, and reckons 4 MB for opening a
# file, so that a task reads 32 files at most. Folders of many small files would need very many tasks.
MANY_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32", "spark.sql.files.openCostInBytes": "64KB"}


def record_stream(spark: SparkSession, landing: str, mapping: Mapping | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    mapping = mapping or policy_mapping()
    schema = mapping.tree.record_schema()
    r = (spark.readStream.format("xml").schema(with_corrupt_field(schema))
         .options(rowTag=mapping.tree.root.tag, recursiveFileLookup="true", **parse_options()))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = r.load(landing)
    doc = F.struct(*[F.col(f.name) for f in schema.fields])
    return df.select(F.col("_metadata.file_path").alias("path"), doc.alias("doc"),
                     F.col(CORRUPT).isNotNull().alias("corrupt"))


def start_file_stream(spark: SparkSession, landing: str, target_dir: str, checkpoint: str,
                      mapping: Mapping | None = None, available_now: bool = True,
                      processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Shred arriving files into the ``stream_batch=<id>`` partitions of the tables under ``target_dir``."""
    mapping = mapping or policy_mapping()
    own = session_like(spark, **MANY_FILES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        recs = with_entity_rows(with_root_key(batch, mapping, name="pk_root"), mapping, keep=("path", "corrupt"))
        with kept(recs.withColumn(BATCH, F.lit(batch_id))) as rows:
            good, bad = split_files(rows)
            write_table(bad.withColumn(BATCH, F.lit(batch_id)), os.path.join(target_dir, "_quarantine"),
                        partition_by=[BATCH])
            shredder = StagedTables(good, mapping, carry=(BATCH,))
            for e in mapping.ordered():
                write_table(shredder.table(e.name), os.path.join(target_dir, e.table_name), partition_by=[BATCH])

    stream = record_stream(own, landing, mapping, max_files_per_trigger)
    return start_with_trigger(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now, processing_time).start()
