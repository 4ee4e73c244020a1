"""Loading delivered export files as they land, straight from the text.

The landing folder is watched with its subfolders. Files should appear there complete, by a rename or an
upload that ends in one step, as each is read once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.sources.shared_fact import SharedFact, append_files


def read_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of the text files below `landing_dir`: file_name (the path from there) and line.

    Only a line feed ends a line. Files count however old they are.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    reader = reader.option("latestFirst", "false").option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    # Paths are percent-encoded; a plus sign stands for itself in them.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = re.sub(r"^\w+:(//[^/]*)?", "", landing_dir).rstrip("/") + "/"
    name = F.substr(path, F.locate(folder, path) + len(folder))
    return reader.text(landing_dir).select(name.alias("file_name"), F.col("value").alias("line"))


def start_files_to_fact(lines: DataFrame, table: SharedFact, checkpoint_dir: str, until_caught_up: bool = True) -> StreamingQuery:
    """Append the cleaned plays of each batch of files to the shared fact table.

    `lines` is a stream whose batches hold whole files (file_name, line). The ledger tells which files are loaded, so
    neither a replayed batch nor a lost checkpoint repeats one.
    """
    writer = lines.writeStream.foreachBatch(lambda batch, _: append_files(batch, table)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()
