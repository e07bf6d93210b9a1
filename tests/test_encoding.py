"""One-hot encoding with many levels; the levels are made up for the tests."""

from riskloom.operators import encoding


def test_a_column_of_many_levels(spark):
    n = 50_000
    train = spark.range(n, numPartitions=4).selectExpr("id AS k", "concat('v', id) AS many", "if(id % 3 = 0, 'é', 'e') AS few", "cast(null AS string) AS gap")
    levels = encoding.level_table(train, ["many", "few", "gap"]).cache()
    assert levels.count() == n + 2
    assert [tuple(r) for r in levels.where("column_name = 'few'").orderBy("position").collect()] == [("few", "e", 0), ("few", "é", 1)]
    names = sorted(f"v{k}" for k in range(n))
    some = levels.where("column_name = 'many' and position % 9999 = 0").collect()
    assert len(some) == 6 and all(names[r.position] == r.level for r in some)
    rows = spark.createDataFrame([(1, "v7", "é"), (2, "new", None), (3, None, "e")], "k long, many string, few string")
    found = {r.k: r.levels for r in encoding.encoded_vectors(rows, "k", ["many", "few", "gap"], levels).collect()}
    assert {k: (v.size, v.indices.tolist()) for k, v in found.items()} == {
        1: (n + 2, [names.index("v7"), n + 1]), 2: (n + 2, []), 3: (n + 2, [n])}
    cells = encoding.encoded_cells(rows, ["k"], ["many", "few", "gap"], levels)
    assert cells.count() == 3 * (n + 2)
    assert sorted(tuple(r) for r in cells.where("value = 1").collect()) == [(1, "few_é", 1), (1, "many_v7", 1), (3, "few_e", 1)]
