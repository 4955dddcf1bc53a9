import pytest
from pyspark.sql import functions as F

from shoplens.llm.mixing import mix, mix_positions, targets, word_count


def dealt(sizes, weights, share, most):
    """Targets by dealing what full sources can't give again and again."""
    left, full = share * sum(sizes), set()
    while True:
        open_ = [i for i in range(len(sizes)) if i not in full]
        level = (left - sum(most * sizes[i] for i in full)) / max(sum(weights[i] for i in open_), 1e-12)
        more = {i for i in open_ if level * weights[i] > most * sizes[i]}
        if not more:
            return [most * s if i in full else level * weights[i] for i, s in enumerate(sizes)]
        full |= more


@pytest.mark.parametrize("sizes", [[1000, 10, 20, 400], [5, 5, 5, 5], [0, 7, 900, 1], [100, 0, 0, 0]])
def test_targets_as_dealt_by_hand(spark, sizes):
    weights = [3.0, 1.0, 2.0, 3.0]
    rows = spark.createDataFrame([(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in targets(rows).collect()}
    assert [found[f"s{i}"] for i in range(4)] == pytest.approx(dealt(sizes, weights, 1.5, 2))


def test_takes_the_exact_budget_from_each_source(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 90 + 1), None if i % 5 == 0 else f"s{i % 5 ** 2 % 3}") for i in range(600)],
                                 "doc_id long, text string, source string")
    placed = mix_positions(docs).toPandas()
    for _, source in placed.groupby("source", dropna=False):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 0.5
        assert (source["taken"] <= 2 * source["size"]).all()
        # The places are those of one order without gaps.
        source = source.sort_values(["mix_key", "doc_id"])
        assert (source["words_before"] == source["size"].cumsum() - source["size"]).all()
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    words = mixed.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).toPandas()
    taken = placed.groupby("source", dropna=False)["taken"].sum()
    assert sorted(words["n"]) == sorted(taken)
    again = mix_positions(docs.repartition(7)).toPandas()
    assert set(again.itertuples(index=False, name=None)).__len__() == len(placed)
    assert again.sort_values("doc_id")["taken"].tolist() == placed.sort_values("doc_id")["taken"].tolist()


def test_odd_rows(odd_docs, no_docs):
    placed = mix_positions(odd_docs)
    assert placed.count() == odd_docs.count()
    assert placed.filter("size = 0 AND taken > 0").isEmpty()
    mixed = mix(odd_docs)
    assert mixed.schema == odd_docs.schema and mixed.filter("slot <> 'mine8'").isEmpty()
    assert mixed.filter("n_chars <> length(text)").isEmpty()
    assert mix_positions(no_docs).isEmpty() and mix(no_docs).isEmpty()
