"""How often a model, made up for the test, is asked each prompt."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from pagemill.plans import quick
from pagemill.sources import reply_store


def model(folder):
    """Notes every prompt; is busy with "busy" and breaks on "boom" until the file ``mended`` exists."""
    def ask(prompts):
        mended, status = os.path.exists(folder + "/mended"), []
        for p in prompts:
            if p == "boom" and not mended:
                raise RuntimeError("stopped")
            with open(folder + "/asked", "a") as f:
                f.write(p + "\n")
            status.append(429 if p == "busy" and not mended else 200)
        return pd.DataFrame({"status": status, "body": ["re: " + p for p in prompts]})

    return ask


def asked(folder):
    with open(folder + "/asked") as f:
        return Counter(f.read().split("\n")[:-1])


def test_equal_prompts_are_asked_once_and_a_stop_costs_little(spark, tmp_path):
    folder = str(tmp_path)
    ask = lambda df: quick.run_extractor(df, model(folder))
    prompts = lambda texts: spark.createDataFrame([(f"r{i}", t) for i, t in enumerate(texts)], "request_id string, prompt string")
    texts = [f"p{i % 30}" for i in range(60)] + ["busy"]
    found = reply_store.replies(prompts(texts), folder + "/replies", ask, per_task=5).collect()
    assert len(found) == 61 and {r.request_id: r.body for r in found}["r31"] == "re: p1"
    assert set(asked(folder).values()) == {1} and len(asked(folder)) == 31
    more = texts + ["boom"] + [f"q{i}" for i in range(200)]
    with pytest.raises(Exception):
        reply_store.replies(prompts(more), folder + "/replies", ask, per_task=2)
    done = {r.prompt_key for r in spark.read.parquet(folder + "/replies").collect()}
    assert len(done) > 31
    open(folder + "/mended", "w").close()
    found = reply_store.replies(prompts(more), folder + "/replies", ask, per_task=2).collect()
    assert len(found) == len(more) and {r.status for r in found} == {200}
    times = asked(folder)
    # Only prompts of tasks that were at work when the run stopped are asked again.
    assert all(times[f"p{i}"] == 1 for i in range(30)) and sum(n > 1 for n in times.values()) <= 40
    reply_store.replies(prompts(more), folder + "/replies", ask)
    assert asked(folder) == times
