"""Language identification on held-out documents and on odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlake.llm import jobs, language


def test_held_out_documents(spark, data_root):
    found = jobs.document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang", "text")
    held = found.where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.97
    assert found.count() == truth.count()
    assert found.where("NOT score BETWEEN 0 AND 1 OR score IS NULL OR lang_pred IS NULL").isEmpty()


def test_odd_texts_and_clashing_columns(spark):
    # Made-up sentences, repeated so that there is something to learn from.
    english, german = "the weather was nice and we went to the sea ", "das wetter war schön und wir gingen an den strand "
    schema = "doc_id bigint, text string, lang string, lang_pred string, Score string"
    marked = [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de", None, "x") for i in range(9)]
    marked += [(20, english, None, None, ""), (21, None, "fr", None, ""), (22, "123 !?", "es", None, "")]
    documents = spark.createDataFrame(marked, schema)
    model = language.train(documents)
    assert list(model.dictionaries) == ["de", "en"]  # texts without letters teach nothing
    texts = [None, "", " \n", "12 % 4", "AND WE WENT to the sea!", "Wir gingen; an den Strand?", (german + "\n") * 40_000, "é"]
    rows = [(i, text, "en", "mine", "mine") for i, text in enumerate(texts)]
    found = language.with_language(spark.createDataFrame(rows, schema).repartition(3), model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score", "reliable"]
    got = {row.doc_id: row for row in found.collect()}
    assert [got[i].lang_pred for i in range(7)] == ["und"] * 4 + ["en", "de", "de"]
    assert all(got[i].score == 0 and not got[i].reliable for i in range(4)) and got[6].reliable
    assert got[7].lang_pred in ("de", "en")


def test_without_marked_documents(spark):
    schema = "doc_id bigint, text string, lang string"
    none = spark.createDataFrame([], schema)
    model = language.train(none)
    assert language.with_language(none, model).count() == 0
    one = spark.createDataFrame([(1, "hello", None)], schema)
    assert language.with_language(one, model).first().lang_pred == "und"
    alone = language.train(spark.createDataFrame([(None, "hello you", "en")], schema))
    assert language.with_language(one, alone).select("lang_pred", "score").first() == ("en", 1.0)
