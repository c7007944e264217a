"""Column functions over whole texts, and checkpoints for tables that several steps read."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from approxframe.session import ensure_checkpoint_dir


BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches() -> None:
    """Let Python workers get texts in batches of about 4 MB instead of Spark's default of 64 MB.

    A size that the session was given is left as it is.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_KEY) == "67108864b":
        conf.set(BATCH_KEY, "4m")


def text_function(function: Callable[[str], tuple], schema: str):
    """A column function that applies ``function`` to every whole text and returns a struct.

    A null text counts as empty. Only the text column travels to Python, so other
    columns of any name are left alone. Spark evaluates the function once per row,
    even where a later filter uses its result.
    """
    use_small_batches()
    fields = StructType.fromDDL(schema).names

    @F.pandas_udf(schema)
    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(t if isinstance(t, str) else "") for t in texts], columns=fields)

    return apply.asNondeterministic()


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that later steps and lost executors reread it."""
    use_small_batches()
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def row_hash(df: DataFrame, seed: int | None = None) -> Column:
    """A 64-bit hash of a whole row. Maps, which Spark does not hash, go by their text."""
    def has_map(kind: DataType) -> bool:
        if isinstance(kind, StructType):
            return any(has_map(f.dataType) for f in kind.fields)
        return isinstance(kind, MapType) or isinstance(kind, ArrayType) and has_map(kind.elementType)

    columns = [F.to_json(F.struct(df[f"`{f.name}`"])) if has_map(f.dataType) else df[f"`{f.name}`"] for f in df.schema.fields]
    return F.xxhash64(*([] if seed is None else [F.lit(seed)]), *columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
