"""Page-type classification (article, list, product, forum, docs, error).

Each snapshot becomes a small dense vector of structural counts that Spark
computes natively from the HTML (list items, code blocks, tables, forum
posts, paragraphs, headings, links, images, size, status), on a log scale.
A random forest from Spark ML is trained on labeled snapshots and applied to
every successfully fetched page; training and scoring are ordinary
distributed DataFrame jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C

# Elements counted as features, by tag name, in the lower-cased HTML.
TAG_FEATURES = ["li", "ul", "ol", "pre", "code", "table", "th", "td", "p", "h2", "h3", "a", "img", "article",
                "main", "aside", "form", "span"]
# Other features: (feature name, pattern counted in the lower-cased HTML).
TEXT_FEATURES = [("post", r"class=\"[^\"]*post"), ("user", r"class=\"[^\"]*user"), ("price", r"price")]
FEATURES = TAG_FEATURES + [name for name, _ in TEXT_FEATURES] + ["length"]


def structure(snaps: DataFrame) -> DataFrame:
    """Log-scaled structural counts of each snapshot's HTML.

    All start tags of interest are found in one regular-expression pass
    (an alternation of the tag names); their counts are then taken from
    that array, so the HTML is scanned four times in all rather than once
    per feature.
    """
    html = F.lower(F.coalesce(F.col("html"), F.lit("")))
    tags = F.regexp_extract_all(html, F.lit("<(" + "|".join(TAG_FEATURES) + r")[\s>]"), 1)
    snaps = snaps.select("snap_id", html.alias("h"), tags.alias("tags"))
    def is_tag(name):
        return lambda t: t == F.lit(name)

    cols = [F.log1p(F.size(F.filter("tags", is_tag(name)))).alias(name) for name in TAG_FEATURES]
    cols += [F.log1p(F.size(F.regexp_extract_all("h", F.lit(pat), 0))).alias(name) for name, pat in TEXT_FEATURES]
    cols.append(F.log1p(F.length("h")).alias("length"))
    return snaps.select("snap_id", *cols)


def clean_labels(labels: DataFrame) -> DataFrame:
    """One label per snapshot: trimmed, lower-cased, most frequent, ties alphabetical."""
    l = labels.select("snap_id", F.lower(C.js_trim("page_type")).alias("label"))
    counts = l.groupBy("snap_id", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("snap_id").orderBy(F.col("n").desc(), F.col("label"))
    return counts.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("snap_id", "label")


def train(snaps: DataFrame, labels: DataFrame, holdout=None, seed: int = 7):
    """Fit the pipeline on labeled snapshots (minus ``holdout`` rows when given)."""
    data = structure(snaps).join(clean_labels(labels), "snap_id")
    if holdout is not None:
        data = data.filter(~holdout)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=60, maxDepth=6, seed=seed),
    ])
    return pipeline.fit(data)


def predict(model, snaps: DataFrame) -> DataFrame:
    fetched = snaps.filter(C.ok_status("http_status") & C.non_empty("html"))
    scored = model.transform(structure(fetched))
    to_label = IndexToString(inputCol="prediction", outputCol="page_type", labels=model.stages[0].labels)
    return to_label.transform(scored).select("snap_id", "page_type")


def page_type_classifier(snaps: DataFrame, labels: DataFrame, holdout=None) -> DataFrame:
    snaps = snaps.select("snap_id", "http_status", "html")
    model = train(snaps, labels, holdout)
    return predict(model, snaps)


def run_page_type_classifier(spark, base):
    """Trained with labeled snapshots whose snap_id is a multiple of 5 held out for evaluation."""
    snaps = tables.read(spark, base, tables.SNAPSHOTS)
    labels = tables.read(spark, base, tables.LABELS)
    return page_type_classifier(snaps, labels, holdout=(F.col("snap_id") % 5 == 0))
