"""The Merkle manifest against trees that are built whole in memory. All texts are made up."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from gradeframe.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, digest string, tree string, place int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """The root of the nodes, and the siblings of each on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            paths[k] += nodes[place ^ 1:(place ^ 1) + 1]
            at[k] = place // 2
        nodes = [sha(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    """Root, subroot and siblings by leaf, in order."""
    trees = {}
    for lang, members in itertools.groupby(sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode())), lambda r: r[2]):
        trees[lang] = [leaf(r) for r in sorted(members, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
    tops = {lang: climb(leaves) for lang, leaves in trees.items()}
    root, above = climb([subroot for subroot, _ in tops.values()])
    return [(node, tops[lang][0], root, below + beyond) for (lang, leaves), beyond in zip(trees.items(), above)
            for node, below in zip(leaves, tops[lang][1])]


def rows_of(**sizes):
    rows, ids = [], itertools.count()
    for lang, size in sizes.items():
        rows += [(next(ids), f"site{k % 3}", None if lang == "none" else lang, None if k % 11 == 5 else k,
                  None if k % 7 == 3 else f"é text {k}" * (k % 4), "clash", "clash", 1) for k in range(size)]
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 1, "none": 1}, {"en": 2}, {"en": 64, "de": 65, "none": 63, "é": 5, "z": 1},
                                   {"en": 4097, "de": 3}, {f"l{k}": 1 + k % 3 for k in range(70)}])
def test_proofs_equal_whole_trees(spark, sizes):
    rows = rows_of(**sizes)
    if len(rows) > 100:  # repeated rows, and rows without an id
        rows += [rows[0], rows[0], (None, *rows[1][1:]), (None, None, None, None, None, None, None, None)]
    found = manifest.proofs(manifest.build(spark.createDataFrame(rows, SCHEMA).repartition(7))).collect()
    assert sorted((r.leaf, r.subroot, r.root, [s for s in r.siblings if s]) for r in found) == sorted(expected(rows))


def test_changed_and_missing_rows_are_found(spark):
    rows = rows_of(en=150, de=20)
    rows += [rows[0], (rows[1][0], "other", *rows[1][2:])]
    docs = spark.createDataFrame(rows, SCHEMA)
    later = docs.where("doc_id <> 7").withColumn("text", F.when(F.col("doc_id") == 9, "new").otherwise(F.col("text")))
    made = manifest.build(docs)
    assert manifest.verify(made, docs).where("verified").count() == len(rows)
    bad = {r.doc_id: r.folded_root for r in manifest.verify(made, later).where("not verified").collect()}
    assert bad.keys() == {7, 9} and bad[7] is None and len(bad[9]) == 64


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.verify(manifest.build(docs), docs).count() == 0
