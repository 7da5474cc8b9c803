"""A manifest that proves which documents a data set holds: a Merkle tree over their digests.

The leaves of a source, in order of ``doc_id``, are hashed in runs of three, these digests again, and so on up to the source's
subroot; the subroots form the root in the same way. What is stored is the children of each digest. To prove a leaf, its
place in base 3 leads down from the root: at each digest the next digit selects a child, and the children that it leaves are the proof, read backwards.

A page holds the records of up to ``3 ** DIGITS`` neighbouring leaves. The tops of pages are the leaves of the next layer, so
four layers are enough for any corpus, and no task sees more than a page of a tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import staged

#: Children of a digest.
RUN = 3
#: Digits of a leaf's place in its page.
DIGITS = 7

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: What stands before and after a node in its run, from the leaf's run up.
PATH = "array<struct<before: string, after: string>>"
PATH_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
PAGE_SCHEMA = pa.schema([("tree", pa.string()), ("page", pa.int64()), ("total", pa.int64()), ("digest", pa.string()),
                         ("records", pa.map_(pa.string(), pa.list_(pa.string())))])


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``-`` if null, else as its length in UTF-8 bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the ``place`` of each node in its ``tree``, from 0, and the tree's ``total``.

    All nodes are sorted over the cluster, and each partition counts on from where the one before it ended.
    """
    rows = staged(nodes.orderBy("tree", *[F.col(c).asc_nulls_first() for c in order]).withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("row", 33)
    runs = rows.groupBy(F.col("tree").alias("its_tree"), part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("its_tree")
    earlier = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("its_tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    return (rows.join(runs, (F.col("tree") == F.col("its_tree")) & (part == F.col("part"))).withColumn("place", F.col("row") + F.col("shift"))
            .drop("row", "its_tree", "part", "shift"))


def build(nodes: DataFrame, digits: int = DIGITS) -> list[DataFrame]:
    """The pages of each layer, from the leaves up.

    ``nodes`` has ``tree``, ``place``, ``total`` and ``digest``. A page has the ``total`` of its tree's nodes
    in its layer, its top ``digest`` and the ``records``: digests and their children.
    """
    size = RUN ** digits

    def climb(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total, nodes, records = rows["total"][0].as_py(), rows["digest"].to_pylist(), {}
        for _ in range(digits):
            if len(nodes) == 1 and total <= size:
                break
            runs = [nodes[i:i + RUN] for i in range(0, len(nodes), RUN)]
            nodes = [sha256("".join(r).encode()).hexdigest() for r in runs]
            records.update(zip(nodes, runs))
        page = {"tree": rows["tree"][0].as_py(), "page": rows["place"][0].as_py() // size, "total": total, "digest": nodes[0], "records": list(records.items())}
        return pa.Table.from_pylist([page], PAGE_SCHEMA)

    layers, above = [], nodes.select("tree", "place", "total", "digest")
    while True:
        pages = above.groupBy("tree", F.floor(F.col("place") / size)).applyInArrow(climb, "tree string, page long, total long, digest string, records map<string, array<string>>")
        layers.append(staged(pages, "manifest-records"))
        above = layers[-1].where(F.col("total") > size).select("tree", F.col("page").alias("place"), F.ceil(F.col("total") / size).alias("total"), "digest")
        if above.isEmpty():
            return layers


def tops(layers: Sequence[DataFrame], digits: int = DIGITS) -> DataFrame:
    """The top ``digest`` of each ``tree``."""
    whole = [pages.where(F.col("total") <= RUN ** digits).select("tree", "digest") for pages in layers]
    out = whole[0]
    for w in whole[1:]:
        out = out.union(w)
    return out


def prove(requests: DataFrame, layers: Sequence[DataFrame], above: DataFrame, digits: int = DIGITS) -> DataFrame:
    """``requests`` (``tree``, ``place`` and other columns) with ``top``, their tree's digest, and ``path``, the proof.

    ``above`` gives the ``path`` from the top of each ``tree`` on.
    """
    size, paths = RUN ** digits, None
    for k in reversed(range(len(layers))):
        pages = layers[k]
        start = pages.where(F.col("total") <= size).join(above, "tree").select(pages.columns + [F.col("digest").alias("top"), "path"])
        if paths is not None:
            start = start.unionByName(pages.join(paths.withColumnRenamed("place", "page"), ["tree", "page"]).select(pages.columns + ["top", "path"]))
        asked = requests if k == 0 else layers[k - 1].where(F.col("total") > size).select("tree", F.col("page").alias("place"))
        schema = asked.withColumns({"top": F.lit(""), "path": F.lit(None).cast(PATH)}).schema
        paths = (asked.groupBy("tree", F.floor(F.col("place") / size)).cogroup(start.groupBy("tree", F.col("page")))
                 .applyInArrow(descent(digits), schema))
        if k:
            paths = staged(paths, "manifest-paths")
    return paths


def descent(digits: int):
    """A function that leads the requests of a page down from its top digest."""
    def descend(asked: pa.Table, pages: pa.Table) -> pa.Table:
        [page] = pages.to_pylist()
        records, depth, paths = dict(page["records"]), 0, []
        while depth < digits and RUN ** depth < page["total"]:
            depth += 1
        for place in asked["place"].to_pylist():
            node, left = page["digest"], []
            for power in reversed(range(depth)):
                children, digit = records[node], place // RUN ** power % RUN
                left.append({"before": "".join(children[:digit]), "after": "".join(children[digit + 1:])})
                node = children[digit]
            paths.append(left[::-1] + page["path"])
        return asked.append_column("top", pa.array([page["top"]] * len(paths), pa.string())).append_column("path", pa.array(paths, PATH_TYPE))

    return descend


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and its proof."""
    return F.aggregate(path, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "").cast("binary"), 256)


def document_proofs(leaves: DataFrame, digits: int = DIGITS) -> DataFrame:
    """``leaves`` with their source's ``subroot``, the ``root`` of the manifest and the ``path`` that proves each.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf``, the first two of which may be null, and any other columns except those added
    and ``tree``, ``place``, ``total``, ``digest`` and ``top``. Sources go by their UTF-8 bytes, null first, and so do null ids among leaves; rows
    that share an id go by their digests. Without rows there is no root, and the result is empty.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null sorts before every name
    nodes = staged(placed(leaves.withColumns({"tree": tree, "digest": F.col("leaf")}), ["doc_id", "digest"]), "manifest-leaves")
    layers = build(nodes, digits)
    sources = staged(placed(tops(layers, digits).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "manifest-sources")
    upper = build(sources, digits)
    nothing = sources.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(PATH).alias("path"))
    above = staged(prove(sources, upper, nothing, digits).select(F.col("name").alias("tree"), F.col("top").alias("root"), "path"), "manifest-sources")
    root = above.select("root").first()
    found = prove(nodes, layers, above.drop("root"), digits).withColumnRenamed("top", "subroot")
    return found.withColumn("root", F.lit(root and root[0])).drop("tree", "place", "total", "digest")
