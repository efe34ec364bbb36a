"""Tables that a job writes between its steps.

They lie in the folder that `spark.checkpoint.dir` names, which every executor
and the driver share, so a lost executor costs only the tasks it was running.
The files stay there after the job, since its result may still read them; clear
the folder by its own retention rule.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from kontor.session import checkpoint_dir as shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as a new Parquet table in the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until df has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
