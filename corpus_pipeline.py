"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, as
it leaves them; the last returns token pieces with their places in sequences.

Documents without text go in the first stage, as do all others with fewer words
than its rules ask for.  A null language or source is a group of its own there.
Of repeated rows, one stays after the second stage.  Extra columns are kept until
the texts are packed.  An empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubewright.llm import packing, quality, secrets, simhash
from cubewright.llm.common import written
from cubewright.session import table_path

STAGES = [
    ("quality rules", quality.keep_good),
    ("near-duplicates", simhash.keep_one_of_each),
    ("secrets", secrets.mask_secrets),
    ("packing", packing.pack_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
