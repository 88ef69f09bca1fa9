"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from starloom.session import delete_folder, ensure_checkpoint_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def keep(df: DataFrame) -> DataFrame:
    """``df`` written once as parquet below ``spark.checkpoint.dir`` and read back.

    Used where several later steps read the same intermediate result.  The
    files outlive the executors that wrote them, so a lost executor costs no
    recomputation.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    kept = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[kept] = path
    return kept


def drop(*tables: DataFrame) -> None:
    """Delete tables that :func:`keep` returned, once nothing is going to read them again.

    The collection afterwards lets Spark's cleaner remove the shuffle files of
    the finished steps, which it otherwise does every half hour.
    """
    for table in tables:
        delete_folder(table.sparkSession, _folders.pop(table))
    tables[0].sparkSession.sparkContext._jvm.System.gc()
