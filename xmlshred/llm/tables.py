"""Small helpers that the operators share: written intermediate tables, column clashes."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import DataFrame

from ..session import work_dir

_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage(df: DataFrame, purpose: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder under the cluster's checkpoint folder and read
    it back: later steps start from files that every executor can read again."""
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    _STAGED[staged] = path
    return staged


def discard(*staged: DataFrame) -> None:
    """Remove tables that :func:`stage` returned and that nothing will read any more."""
    for df in staged:
        path = _STAGED.pop(df)
        store, at = fs.FileSystem.from_uri(path)
        store.delete_dir(at)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns whose names an operator is about to use."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])
