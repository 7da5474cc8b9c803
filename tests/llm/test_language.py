"""Language identification on held-out text, and what the other evidence adds."""

from pyspark.sql import functions as F

from strata.llm import language, queries
from tests.llm.conftest import DOCUMENTS

SCHEMA = "text string, tag string, url string, row string, host string"


def test_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language.fit_text_model(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs.where("doc_id % 2 = 1"), model, F.col("text"), F.lit(None).cast("string"), F.lit(None).cast("string")).collect()
    right = sum(r["language_id"]["language"] == r["lang"] and r["language_id"]["accepted"] for r in found)
    assert right >= 0.95 * len(found)


def test_evidence_is_fused(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language.fit_text_model(docs)
    # Made-up pages: two short ones that only their tag or address can settle.
    rows = [("a", "fr-CA", None, "x", None), ("a", None, "https://www.example.de/x", "x", None), ("12 34", "es", None, "x", None), (None, None, None, None, None)]
    rows += [("der die und ist nicht mit", None, "https://news.example.org/1", "x", None)] * 60 + [("a e", None, "https://news.example.org/2", "y", None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = language.identify(pages, model, F.col("text"), F.col("tag"), language.address_host(F.col("url")))
    assert found.columns == [*pages.columns, "language_id"] and found.count() == len(rows)
    got = {(r["tag"], r["url"]): r["language_id"] for r in found.collect()}
    assert got["fr-CA", None]["language"] == "fr" and got[None, "https://www.example.de/x"]["language"] == "de"
    assert got["es", None]["language"] == "es" and not got["es", None]["accepted"] and not got[None, None]["accepted"]
    assert got[None, "https://news.example.org/2"]["language"] == "de"


def test_pages_use_markup_address_and_host(spark, folder, small):
    given = spark.read.parquet(f"{small}/pages.parquet").collect()
    found = {r["page_id"]: r for r in queries.page_language(spark, small).collect()}
    assert found.keys() == {r["page_id"] for r in given}
    assert sum(f'<html lang="{found[r["page_id"]]["language"]}">' in r["html"] for r in given) >= 0.95 * len(given)
    # Made-up pages: the text of the first three says nothing, so only the other evidence can settle them.
    pages = [(1, "https://a.example.org/", "<!-- <html lang=de> --><html lang=fr-CA><p>1"), (2, "https://www.example.de/x", "<p>1"), (3, "https://news.example.org/2", "<p>1"), (4, None, None)]
    pages += [(i, "https://news.example.org/1", "<p>der die und ist nicht mit") for i in range(10, 70)]
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").collect()]
    got = {r["page_id"]: r["language"] for r in queries.page_language(spark, folder(("pages", pages, "page_id long, url string, html string"), ("documents", docs, DOCUMENTS))).collect()}
    assert len(got) == len(pages) and (got[1], got[2], got[3]) == ("fr", "de", "de")


def test_no_documents(spark, folder):
    none = folder(("documents", [], DOCUMENTS), ("pages", [(1, None, "<p>a")], "page_id long, url string, html string"))
    assert [tuple(r) for r in queries.page_language(spark, none).collect()] == [(1, None, 0.0, False)]
    unlabelled = spark.createDataFrame([(1, "abc def", None, None, 1)], DOCUMENTS)
    found = language.identify(unlabelled, language.fit_text_model(unlabelled), F.col("text"), F.col("lang"), F.col("source")).first()
    assert not found["language_id"]["accepted"]
