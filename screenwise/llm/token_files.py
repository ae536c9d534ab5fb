"""Token counts of the documents in flat token files, found by their separators.

A token file is a bare run of little-endian token numbers in which each document ends with the
end-of-document number; there is no index.  Tasks read blocks of the files and search them for
separators with numpy.  A document may span blocks: a prefix scan over the blocks' last separators
tells every block where its first document began.

Defined results for odd input: two separators in a row enclose a document of 0 tokens; tokens after
the last separator are a document without its end (``ended`` false); an empty file has no documents;
a last piece shorter than a token is ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import stored

BLOCK_TOKENS = 1 << 21    # tokens read at a time


def open_location(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a location such as ``file:/data/x`` or ``hdfs://host/x``."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` (bytes) of the files in a folder; their content is not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def document_lengths(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path``, ``document`` (from 0), ``start``, ``n_tokens`` and ``ended`` for every document.

    ``files`` holds ``path`` and ``length``; ``width`` is the size of a token number in bytes.
    """
    def search(batches):
        for batch in batches:
            for path, tokens, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = open_location(path)
                with system.open_input_file(name) as file:
                    file.seek(start * width)
                    block = np.frombuffer(file.read(min(block_tokens, tokens - start) * width), f"<u{width}")
                ends = np.flatnonzero(block == separator) + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([tokens]), pa.array([start]), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "tokens", "start", "ends"])

    tokens = F.floor(F.col("length") / width)
    blocks = (files.select("path", tokens.alias("tokens")).filter("tokens > 0")
              .select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("start"))
              .repartition(F.col("path"), F.col("start")))
    found = stored(blocks.mapInArrow(search, "path string, tokens long, start long, ends array<long>"),
                   files.sparkSession, "separators")
    # The scan sees one short row per block; the separators themselves stay where they are.
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("path", "start", F.array_max("ends").alias("last"), F.size("ends").alias("n")).select(
        F.col("path").alias("p"), F.col("start").alias("s"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    begin = lambda i: F.coalesce(F.get(F.col("ends"), i - 1) + 1, F.col("open"))
    document = lambda i, end, ended: F.struct(
        (F.col("before") + i).alias("document"), begin(i).alias("start"), (end - begin(i)).alias("n_tokens"),
        F.lit(ended).alias("ended"))
    rest = F.when((F.col("start") + block_tokens >= F.col("tokens")) & (begin(F.size("ends")) < F.col("tokens")),
                  F.array(document(F.size("ends"), F.col("tokens"), False)))
    whole = F.transform("ends", lambda end, i: document(i, end, True))
    return (found.join(scan, (F.col("path") == F.col("p")) & (F.col("start") == F.col("s")))
            .select("path", F.explode(F.concat(whole, F.coalesce(rest, F.filter(whole, lambda _: F.lit(False))))).alias("d"))
            .select("path", "d.*"))
