"""Audited property classes and a property classifier learned from them.

The classifier reads only the registry rows' own text: the description's
words (lower-cased, one line, the boundary clause removed) plus the class
that the description rules give, as one extra token. Features are hashed, so
their width does not grow with the vocabulary, and a multinomial logistic
regression is fitted with Spark ML, which trains over partitions with a
tree-aggregated gradient; no data passes through the driver.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedframe.functions.classify import property_class
from deedframe.functions.description import field_pieces
from deedframe.functions.text import normalize_one_line
from deedframe.functions.vocab import PROPERTY_CLASSES
from deedframe.operators import audits as A
from deedframe.operators.extract import boundary_stages, drop_helpers
from deedframe.sources.tables import read_audits, read_deeds, unique_records

FOLDS = 5
SEED = 17
#: Training rows that one task reads in each pass of the fit.
ROWS_PER_TASK = 10_000


def latest_audit_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the class of its latest non-null audit."""
    return A.latest_audit_label(read_audits(spark, folder))


def audit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose auditors disagree on the property class."""
    return A.audit_conflicts(read_audits(spark, folder))


def description_features(records: DataFrame) -> DataFrame:
    """``record_id`` and the token array ``words`` of each description.

    Words are the lower-cased letter-and-digit runs of the description
    without its boundary clause, plus a ``rule_<class>`` token carrying the
    rule-based class. A NULL description gives only the rule token.
    """
    staged = boundary_stages(records.select("record_id", "property_description"), "property_description")
    staged = staged.withColumn("_df_pieces", field_pieces(F.col("_df_main")))
    rule = property_class(F.col("_df_pieces"))
    text = F.lower(F.coalesce(F.col("_df_main"), F.lit("")))
    words = F.regexp_extract_all(text, F.lit("[\\p{L}\\p{N}]+"), F.lit(0))
    rule_token = F.concat(F.lit("rule_"), F.lower(rule))
    out = staged.select("record_id", F.concat(words, F.array(rule_token)).alias("words"))
    return drop_helpers(out)


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCol="label_text", outputCol="label")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=60, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, tf, idf, lr])


def _predict(model, features: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(features)
    back = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=list(labels))
    out = back.transform(scored).select("record_id", "predicted_class")
    return out.withColumn(
        "predicted_class",
        F.when(F.col("predicted_class").isin(*PROPERTY_CLASSES), F.col("predicted_class")).otherwise(F.lit("Others")),
    )


def labelled_features(deeds: DataFrame, audits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of every distinct record, and of the labelled ones with labels.

    In each pass of a fit every task sends a gradient as wide as the features, so the
    labelled records are dealt over few tasks. Keep them (``cache``) while fitting.
    """
    texts = deeds.select("record_id", "property_description")
    labels = A.latest_audit_label(audits).select("record_id", F.col("property_class").alias("label_text"))
    # Only audited descriptions are parsed for fitting.
    audited = description_features(unique_records(texts.join(labels, "record_id", "left_semi")))
    slots = deeds.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(slots, -(-labels.count() // ROWS_PER_TASK)))
    train = audited.join(labels, "record_id").repartition(tasks, "record_id").sortWithinPartitions("record_id")
    return description_features(unique_records(texts)), train


def fold_of(record_id) -> F.Column:
    """The cross-validation fold of a record, fixed by its id."""
    return F.pmod(F.xxhash64(record_id), F.lit(FOLDS)).cast("int")


def cross_validate(deeds: DataFrame, audits: DataFrame) -> DataFrame:
    """Five-fold agreement of the learned class with the audited label.

    Labelled records are split into folds by ``record_id``; each fold is
    predicted by a model trained on the other four; the five models are fitted
    side by side. Returns one row per fold (``fold``, ``records``,
    ``agreement``) and an ``all`` row.
    """
    _, train = labelled_features(deeds, audits)
    train = train.withColumn("fold", fold_of(F.col("record_id"))).cache()

    def fold_hits(k: int) -> DataFrame:
        model = _pipeline().fit(train.where(F.col("fold") != k))
        held = train.where(F.col("fold") == k)
        pred = _predict(model, held.drop("label_text")).join(held.select("record_id", "label_text"), "record_id")
        return pred.select(F.lit(str(k)).alias("fold"), (F.col("predicted_class") == F.col("label_text")).alias("hit"))

    train.count()
    with ThreadPool(FOLDS) as pool:
        parts = pool.map(inheritable_thread_target(deeds.sparkSession)(fold_hits), range(FOLDS))
    hits = parts[0]
    for p in parts[1:]:
        hits = hits.unionByName(p)
    per_fold = hits.groupBy("fold").agg(F.count(F.lit(1)).alias("records"), F.avg(F.col("hit").cast("double")).alias("agreement"))
    overall = hits.agg(F.lit("all").alias("fold"), F.count(F.lit(1)).alias("records"), F.avg(F.col("hit").cast("double")).alias("agreement"))
    # The six-row result is materialised before the cached training rows go.
    result = per_fold.unionByName(overall).cache()
    result.count()
    train.unpersist()
    return result


def train_and_score(deeds: DataFrame, audits: DataFrame) -> DataFrame:
    """Fit on all labelled records and predict a class for every record."""
    features, train = labelled_features(deeds, audits)
    train = train.cache()
    model = _pipeline().fit(train)
    train.unpersist()
    return _predict(model, features)


def learned_property_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted property class for every distinct record."""
    return train_and_score(read_deeds(spark, folder), read_audits(spark, folder))


def classifier_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated agreement of the learned classifier."""
    return cross_validate(read_deeds(spark, folder), read_audits(spark, folder))


# Reference SQL (DuckDB, tables as views) restating each job's result.

LATEST_AUDIT_LABELS_SQL = """
SELECT record_id,
       arg_max(property_class, (audited_on, audit_id)) FILTER (WHERE property_class IS NOT NULL) AS property_class,
       arg_max(audit_id, (audited_on, audit_id)) FILTER (WHERE property_class IS NOT NULL) AS audit_id,
       max(audited_on) FILTER (WHERE property_class IS NOT NULL) AS audited_on,
       count(*) AS audits
FROM audited_classes GROUP BY record_id
HAVING count(property_class) > 0
"""

AUDIT_CONFLICTS_SQL = """
SELECT record_id, list_sort(list(DISTINCT property_class)) AS classes, count(*) AS audits
FROM audited_classes WHERE property_class IS NOT NULL
GROUP BY record_id HAVING count(DISTINCT property_class) >= 2
"""
