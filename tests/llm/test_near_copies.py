from tradelens.llm import simhash


def test_one_row_of_each_group_stays(spark):
    first, second, third = "amber boat on a quiet lake", "seven cedar trees near the dune", "paper letters in a silver box"
    rows = [(1, first), (1, first), (None, first), (2, second), (2, third), (None, third), (None, "one more text without an id"), (None, "one more text without an id")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = [(1, first), (2, second), (2, third), (None, "one more text without an id")]
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in want)
