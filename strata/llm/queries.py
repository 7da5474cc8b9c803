"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data folder)``, runs its operator over a whole
table and returns one row for each row of it, unless it says otherwise.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, hard_negatives, html_text, language, lattice, manifest, metric_tree, mixing, personal_data, sharding, simhash, token_files, warc
from strata.llm.columns import staged
from strata.tables import read_table

SHARDS = 40
#: Every row whose id is a multiple of this is a query of the vector search.
QUERY_STEP = 50
NEIGHBOURS = 5
#: Documents with this remainder of their id's checksum, of 7, are held out from learning.
HELD_OUT = 2


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts of checked spans, their digest, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, source_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    order = F.create_map(*[x for i, k in enumerate(personal_data.KINDS) for x in (F.lit(k), F.lit(i))])
    both = F.array_sort(F.transform(F.concat("base", "selected"), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(both).alias("spans"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest document id reachable over near-equal fingerprints."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def text_likelihood(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of each document by word counts and by the subword lattice.

    ``vocabulary`` is a SentencePiece file; by default the 32,000-piece file in the folder ``TOKENIZER_DIR``.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != HELD_OUT, F.lit(True)).alias("learn"))
    scored = lattice.score(docs, path.read_bytes())
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest inner products of the embeddings, in steps of 1/256, for every ``QUERY_STEP``-th id: a row for each neighbour."""
    rows = read_table(spark, source_dir, "embeddings").where(metric_tree.usable(F.col("embedding")))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return metric_tree.top_products(whole, whole.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def mined_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives among the embeddings, in steps of 1/256, for every ``QUERY_STEP``-th id.

    Every seventh id counts as its neighbouring class, so that the classes overlap and close rows can be negatives.
    """
    rows = read_table(spark, source_dir, "embeddings").where(metric_tree.usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = rows.select("vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives.mine(whole, whole.where(F.col("vec_id") % QUERY_STEP == 0))


def page_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each page from its text, the language it declares, its address and its host.

    The text model is fitted on the labelled documents, so what pages declare is evidence of its own.
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", language.address_host(F.col("url")).alias("host"), html_text.text_and_language(F.col("html")).alias("page"))
    model = language.fit_text_model(read_table(spark, source_dir, "documents"))
    found = language.identify(staged(pages, "page-texts"), model, F.col("page.text"), F.col("page.language"), F.col("host"))
    return found.select("page_id", "language_id.*")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of the benchmark, and the items they come from."""
    found = decontaminate.find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    n_hit = decontaminate.hit_words()
    return found.select("row.doc_id", F.col("leaks.n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("leaks.items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the weighted mix of sources takes of each document, in the order of the mix."""
    queued = mixing.queue(read_table(spark, source_dir, "documents"))
    return queued.select("doc_id", "size", "source_size", "target", "taken", "finish").orderBy("finish")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of each document; shards hold nearly equal bytes."""
    docs = sharding.assign_shards(read_table(spark, source_dir, "documents"), SHARDS)
    rows = docs.select("doc_id", sharding.document_size(F.col("text")).alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                       "shard", F.xxhash64("doc_id").alias("place"))
    return sharding.number_slots(rows, "place").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and tell how each page was stored."""
    chunks = warc.read_archives(warc.write_archives(read_table(spark, source_dir, "pages")))
    page = F.substring_index(F.col("record_id"), ":", -1).try_cast("long")
    return chunks.where("last").select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                       F.substring_index("refers_to", ":", -1).try_cast("long").alias("refers_to"))


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """All visible text of each page, laid out as a reader sees it."""
    return html_text.extract_text(read_table(spark, source_dir, "pages"))


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files, read them back, and tell where each document starts.

    ``tokenizer`` is a file of the tokenizers library; by default the byte-level one in the folder ``TOKENIZER_DIR``.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files = token_files.write_tokens(read_table(spark, source_dir, "documents"), path.read_bytes())
    return token_files.read_tokens(spark, files).select("doc_id", "start", "n_tokens", token_files.ids_checksum(F.col("ids")).alias("ids_crc32"))


def manifest_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove each document against the manifest of all; half of them are presented without their line breaks.

    That half, chosen by the checksum of the id, shows that a changed text doesn't lead to the root.
    """
    docs = read_table(spark, source_dir, "documents")
    fields = {name: F.col(name) for name in manifest.FIELDS}
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf_digest(*fields.values()).alias("leaf"), manifest.leaf_digest(*(fields | {"text": changed}).values()).alias("presented"))
    found = manifest.document_proofs(leaves).withColumn("folded_root", manifest.fold(F.col("presented"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
