import os

from pyspark.sql import functions as F

from terracell.llm import jobs
from terracell.llm.language import identify_language, train_language
from terracell.llm.quality import classify_quality, fit


def test_held_out_quality(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    marks = jobs.table(spark, data, "labels").select("doc_id", "quality")
    rows = jobs.document_quality(spark, data).where("held_out").join(marks, "doc_id").groupBy("quality", "predicted").count().collect()
    right = {q: sum(r["count"] for r in rows if r.quality == r.predicted == q) / sum(r["count"] for r in rows if r.quality == q) for q in (0, 1)}
    assert right[0] > 0.9 and right[1] > 0.98


def test_held_out_language(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    found = jobs.document_language(spark, data).where("held_out").join(jobs.table(spark, data, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("lang_pred != 'und'").agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.99


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en", 0.5), (2, "", None, 0.5), (3, "12 %", "en", 0.5), (4, "é", "fr", 0.5), (4, "é", "fr", 0.5),
                                  (None, "word " * 300_000, "en", 0.5)], "doc_id long, text string, lang string, score double")
    found = identify_language(docs, train_language(docs)).collect()
    assert len(found) == 6 and all((r.lang_pred == "und") == (r.doc_id in (1, 2, 3)) and 0 <= r.score <= 1 for r in found)
    scores = classify_quality(docs, fit([], [])).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    assert identify_language(docs.limit(0), train_language(docs.limit(0))).count() == 0
