"""Fetch web pages through a transport that the caller passes.

Addresses are fetched in waves: first those asked for, then the targets of
their redirects, until no chain goes on.  Chains that meet at one address
share its answer, so nothing is asked twice, and every wave is written before
the next starts.

Within a wave the addresses of a host go to one task, which keeps the host's
rate.  A host with very many addresses is cut into slices on several tasks,
each with its part of the rate.  A task takes one address of every host in
turn, so it seldom has to wait for a single host, and keeps several requests
open at a time.
"""

from __future__ import annotations

import threading
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from ..functions import udfs, urls
from ..operators import requests as R
from .stored_pages import SCRAPE_TOOLS

MAX_REDIRECTS = 5
TIMEOUT = 20.0
#: Addresses of one host that a task takes; more are cut into slices.
PER_TASK = 10_000


class Answer(NamedTuple):
    """What a server said: ``location`` is the target of a redirect, ``error`` tells why there is no status."""

    status: int | None
    body: str | None = None
    location: str | None = None
    error: str | None = None


#: Asks one address and gives up after so many seconds.
Transport = Callable[[str, float], Answer]


class Pace:
    """Earliest times at which each host may be asked again."""

    def __init__(self):
        self.lock, self.free = threading.Lock(), {}

    def wait(self, host: object, interval: float) -> None:
        with self.lock:
            now = time.monotonic()
            if len(self.free) > 100_000:
                self.free = {h: t for h, t in self.free.items() if t > now}
            start = max(now, self.free.get(host, 0.0))
            self.free[host] = start + interval
        time.sleep(max(0.0, start - now))


def ask(transport: Transport, address: str, timeout: float) -> Answer:
    """The transport's answer, or an error if it fails or is not back in time."""
    answers = []

    def run():
        try:
            answers.append(transport(address, timeout))
        except Exception as e:  # a caller's transport may fail in any way; one address must not stop the others
            answers.append(Answer(None, error=f"{type(e).__name__}: {e}"))

    asking = threading.Thread(target=run, daemon=True)
    asking.start()
    asking.join(timeout)
    return answers[0] if answers else Answer(None, error=f"no answer within {timeout:g} seconds")


def _target(address: str, answer: Answer) -> str | None:
    """Address that an answer redirects to, if it is one that can be asked."""
    if answer.status is None or not 300 <= answer.status < 400 or answer.location is None:
        return None
    found = urls.serialize(answer.location, address, fragment=False)
    return found if found and found.startswith(("http://", "https://")) else None


def _wave(addresses: DataFrame, transport: Transport, rate: float, timeout: float, connections: int) -> DataFrame:
    """Answers to different addresses (column ``address``), each asked once."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["address", "status", "body", "target", "failure"]
        types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
        pace, waiting, rows = Pace(), deque(), []

        def one(address, host, part, parts):
            pace.wait((host, part), parts / rate)
            answer = ask(transport, address, timeout)
            return address, answer.status, answer.body, _target(address, answer), answer.error

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        with ThreadPoolExecutor(connections) as pool:
            for b in batches:
                for row in zip(*[c.to_pylist() for c in b.columns]):
                    waiting.append(pool.submit(one, *row))
                    if len(waiting) > 2 * connections:
                        rows.append(waiting.popleft().result())
                    if len(rows) == 100:
                        yield batch()
                        rows = []
            rows += [w.result() for w in waiting]
        if rows:
            yield batch()

    hosted = addresses.select("address", F.coalesce(udfs.url_host("address"), F.lit("")).alias("host"))
    sizes = hosted.groupBy("host").agg(F.ceil(F.count("*") / PER_TASK).cast("int").alias("parts"))
    dealt = hosted.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("address"), "parts").cast("int"))
    turn = F.row_number().over(Window.partitionBy("host", "part").orderBy("address"))
    return dealt.withColumn("turn", turn).repartition("host", "part").sortWithinPartitions("turn") \
        .select("address", "host", "part", "parts").mapInArrow(
            each, "address string, status int, body string, target string, failure string")


def fetch_pages(addresses: DataFrame, transport: Transport, folder: str, rate: float, timeout: float = TIMEOUT,
                connections: int = 16) -> DataFrame:
    """One row per different ``url_key``: the page it leads to, or why there is none.

    ``transport`` runs on the executors.  ``rate`` is the number of requests
    per second that one host gets; it is never exceeded, whatever the number
    of tasks.  ``folder`` (new for every run, on shared storage) takes the
    answers of each wave.  A task that is lost with its executor asks its
    addresses again.

    ``final_url`` is the last address asked after ``n_redirects`` redirects
    and ``http_status`` its answer.  ``html`` is null unless the status is 200
    to 299; ``error`` then says why.
    """
    spark = addresses.sparkSession
    moved = addresses.select("url_key").filter("url_key IS NOT NULL").distinct().select("url_key", F.col("url_key").alias("address"))
    for wave in range(MAX_REDIRECTS + 1):
        moved.write.parquet(f"{folder}/chains/n_redirects={wave}")
        chains = spark.read.parquet(f"{folder}/chains/n_redirects={wave}")
        new = chains.select("address").distinct()
        if wave:
            new = new.join(spark.read.parquet(f"{folder}/answers").select("address"), "address", "left_anti")
        _wave(new, transport, rate, timeout, connections).write.parquet(f"{folder}/answers/wave={wave}")
        answers = spark.read.parquet(f"{folder}/answers")
        moved = chains.join(answers.filter("target IS NOT NULL").select("address", "target"), "address") \
            .select("url_key", F.col("target").alias("address"))
        if moved.limit(1).count() == 0:
            break
    # A chain stands where its last wave left it, with the answer it got there.
    last = spark.read.parquet(f"{folder}/chains").groupBy("url_key").agg(
        F.max_by("address", "n_redirects").alias("address"), F.max("n_redirects").alias("n_redirects"))
    status = F.col("status")
    ok = F.coalesce(C.ok_status(status), F.lit(False))
    error = F.when(F.col("target").isNotNull(), f"Fetch failed: more than {MAX_REDIRECTS} redirects") \
        .when(status.isNull(), F.concat(F.lit("Fetch failed: "), F.coalesce("failure", F.lit("no answer")))) \
        .when(~ok, F.concat(F.lit("Fetch failed: HTTP "), status.cast("string")))
    return last.join(answers, "address").select(
        "url_key", F.col("address").alias("final_url"), "n_redirects", status.alias("http_status"),
        F.when(ok, F.coalesce("body", F.lit(""))).alias("html"), error.alias("error"))


def requested_addresses(requests: DataFrame) -> DataFrame:
    """``url_key`` of every web address that scrape requests name, once each."""
    asked = R.distinct_requests(requests.filter(F.col("tool").isin(*SCRAPE_TOOLS) & C.non_empty("url")))
    return web_addresses(asked.select("url")).distinct()


def web_addresses(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``url_key`` of their ``url``, without those that are no http or https address."""
    # Both in one step: a task then needs one Python worker, not two.
    keyed = rows.withColumns({"url_key": udfs.url_key("url"), "_host": udfs.url_host("url")})
    return keyed.filter(F.col("url_key").rlike("^https?://") & F.col("_host").isNotNull()).drop("_host")
