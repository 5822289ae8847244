import hashlib

from pyspark.sql import functions as F

from tessera.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest int, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of some nodes, and for each the siblings before and after it on every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [sha(*nodes[run[0]:run[-1] + 1]) for run in runs]
    return nodes[0], paths


def expected(rows):
    """``doc_id, leaf, subroot, root, path`` of every row, computed plainly."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = [tree([leaf_of(r) for r in groups[n]]) for n in names]
    root, upper = tree([subroot for subroot, _ in inner]) if inner else (None, [])
    return [(r[0], leaf_of(r), subroot, root, path + top)
            for name, (subroot, paths), top in zip(names, inner, upper) for r, path in zip(groups[name], paths)]


def made_up_rows():
    """Groups of one to thirty rows, with nulls, repeated rows and repeated ids."""
    rows = [(i, f"s{i % 7}" if i % 7 else "é", "en", i, f"text {i}\n") for i in range(40)]
    rows += [(100 + i, "hot", None, None, "x" * i) for i in range(28)]
    return rows + [(None, None, None, None, None), (5, "only", "", 0, ""), (7, "", "de", 1, "a"), (7, "hot", "de", 1, "b"), (7, "hot", "de", 1, "b")]


def test_equals_a_plain_computation(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(5)
    found = manifest.manifest(docs, COLUMNS, "doc_id", "source")
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "path"]
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(level) for level in r.path]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def test_changed_rows_are_found(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    docs = docs.withColumn("received", manifest.row_digest(*map(F.col, COLUMNS[:-1]), changed))
    found = manifest.manifest(docs, COLUMNS, "doc_id", "source", keep=["received"])
    for row in found.select("doc_id", (manifest.folded(F.col("received"), F.col("path")) == F.col("root")).alias("same")).collect():
        assert row.same == (row.doc_id is None or row.doc_id % 5 > 0)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", 1, "")], SCHEMA)
    row = manifest.manifest(docs, COLUMNS, "doc_id", "source").first()
    assert row.leaf == row.subroot == row.root == leaf_of((1, "a", "en", 1, "x")) and row.path == []
    assert manifest.manifest(docs.limit(0), COLUMNS, "doc_id", "source").count() == 0
