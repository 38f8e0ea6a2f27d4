"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from motorlake.llm import language

# Made-up sentences of common words, shuffled by row to give training and test texts.
WORDS = {
    "en": "the and of to in that with this was from have are which would there their about when people water house night",
    "de": "der und die das nicht mit auf für eine ist sich auch werden haben wurde über schon wieder zwischen haus nacht wasser",
    "fr": "le la les des et dans que pour une est avec sur pas mais nous vous être avoir toujours maison nuit eau très",
}


def _texts(spark, rows=600):
    df = spark.range(rows).withColumn("lang", F.element_at(F.array(*map(F.lit, WORDS)), (F.col("id") % 3 + 1).cast("int")))
    words = F.element_at(F.create_map(*[x for k, v in WORDS.items() for x in (F.lit(k), F.split(F.lit(v), " "))]), F.col("lang"))
    drawn = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.element_at(words, (F.pmod(F.xxhash64("id", i), F.size(words)) + 1).cast("int")))
    return df.select(F.col("id").alias("doc_id"), "lang", F.array_join(drawn, " ").alias("text"))


def test_held_out_texts_are_recognised(spark):
    docs = _texts(spark)
    model = language.train(docs.filter("doc_id < 400"))
    got = language.identify(docs.filter("doc_id >= 400"), model, carry=("doc_id", "lang")).toPandas()
    assert len(got) == 200 and (got.lang == got.lang_pred).mean() > 0.98
    assert got.score.between(0, 1).all()


def test_odd_texts(spark):
    model = language.train(_texts(spark))
    long = "der und die nicht " * 60_000
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 + 7 = 19 !!", "x"), (4, long, "x"), (4, long, "x"), (5, "漢字", "x")], "doc_id long, text string, score string")
    got = sorted((r.doc_id, r.lang_pred) for r in language.identify(rows, model).collect())
    assert got[:5] == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de")] and got[5][1] in WORDS


def test_without_labels_every_language_is_unknown(spark):
    rows = spark.createDataFrame([(1, "the house", None)], "doc_id long, text string, lang string")
    assert language.identify(rows, language.train(rows)).first().lang_pred == "und"
    assert language.identify(rows.limit(0), language.train(rows.limit(0))).isEmpty()
