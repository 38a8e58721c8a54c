"""Replies of an extraction model, remembered by the prompt that they answer.

A model costs money and time, so equal prompts reach it once, in this run or
in any later one with the same folder.  Replies are written by many short
tasks, and each task's file counts as soon as the task is done: a run that is
stopped starts again with the prompts that have no reply yet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .commit_log import exists

#: Prompts per task: what a stop can cost at most, for each task at work.
PER_TASK = 200
#: Replies that say the model was busy or broken; such prompts are asked again in the next run.
PASSING = "status = 429 OR status >= 500"


def _known(spark, folder: str) -> DataFrame:
    """One reply per prompt key, a final one if there is any."""
    if not exists(spark, folder):
        return spark.createDataFrame([], "prompt_key string, status int, body string")
    best = F.min_by(F.struct("status", "body"), F.when(F.expr(PASSING), 1).otherwise(0)).alias("r")
    return spark.read.parquet(folder).groupBy("prompt_key").agg(best).select("prompt_key", "r.status", "r.body")


def replies(prompts: DataFrame, folder: str, ask: Callable[[DataFrame], DataFrame], per_task: int = PER_TASK) -> DataFrame:
    """``request_id``, ``status`` and ``body`` for every prompt.

    ``prompts`` has ``request_id`` and ``prompt``; ``ask`` turns such rows into
    ``request_id``, ``status`` and ``body``.  It gets a prompt's key as its
    request id.  ``folder`` keeps the replies.
    """
    spark = prompts.sparkSession
    path = scratch_dir(spark, "prompts")
    prompts.select("request_id", "prompt", F.sha2("prompt", 256).alias("prompt_key")).write.parquet(path)
    wanted = spark.read.parquet(path)
    done = _known(spark, folder).filter(f"NOT ({PASSING})").select("prompt_key")
    new = wanted.join(done, "prompt_key", "left_anti").groupBy("prompt_key").agg(F.first("prompt").alias("prompt"))
    keys = wanted.select("prompt_key").distinct().join(done, "prompt_key", "left_anti").count()
    if keys:
        dealt = new.select(F.col("prompt_key").alias("request_id"), "prompt").repartition(-(-keys // per_task), "request_id")
        # With this version of the committer a finished task's file stays, whatever becomes of the others.
        ask(dealt).select(F.col("request_id").alias("prompt_key"), "status", "body") \
            .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(folder)
    return wanted.join(_known(spark, folder), "prompt_key").select("request_id", "status", "body")

