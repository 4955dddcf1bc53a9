import re

from shoplens.llm.decontamination import contamination, without_contaminated, without_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def by_hand(text, items, window):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item_id, item in items:
        own = WORD.findall(lower(item))
        n = min(window, len(own))
        for part in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == part:
                    hit |= set(range(i, i + n))
                    found.add(item_id)
    return len(words), len(hit), found


ITEM = "The quick brown fox, jumps over 12 lazy dogs and then it sleeps in the old barn"
ITEMS = [(1, ITEM), (2, "Only four words here"), (3, "single"), (4, ""), (5, None), (6, ITEM.upper()), (7, "naïve Œuvre")]
TEXTS = [ITEM, f"before -- {ITEM.upper()}! after", ITEM[:60], "x " * 500 + ITEM, "only FOUR words here; only four words here", "a single b",
         "", None, "Naïve œuvre", "naïve Œuvre", "the quick brown fox", ITEM.replace(" ", "\n") * 3, "!?", "four words here only four words"]


def check(spark, docs_of, items, window):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(docs_of(TEXTS), benchmark, window).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        assert (r["n_words"], r["n_hit"], set(r["item_ids"])) == by_hand(TEXTS[r["doc_id"]], items, window), TEXTS[r["doc_id"]]


def test_hits_as_found_by_hand(spark, docs_of):
    check(spark, docs_of, ITEMS, 13)
    check(spark, docs_of, ITEMS[:1], 13)
    check(spark, docs_of, ITEMS[:2], 4)


def test_in_several_passes(spark, docs_of, monkeypatch):
    monkeypatch.setattr("shoplens.llm.decontamination.BROADCAST_PARTS", 5)
    check(spark, docs_of, ITEMS, 13)


def test_passages_across_the_parts_of_long_texts(spark, docs_of, monkeypatch):
    monkeypatch.setattr("shoplens.llm.decontamination.PART_BLOCKS", 2)
    check(spark, docs_of, ITEMS, 13)
    check(spark, docs_of, ITEMS[:2], 4)
    texts = ["x " * n + ITEM + " y" * (40 - n) for n in range(40)]
    found = contamination(docs_of(texts), spark.createDataFrame(ITEMS[:1], "item_id long, text string")).collect()
    assert all((r["n_words"], r["n_hit"], r["spans"][0]["at"]) == (57, 17, r["doc_id"] + 1) for r in found)


def test_removal(spark, docs_of):
    benchmark = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    texts = [f"Keep this. {ITEM} And this.", "clean", None, "x " * 5000 + ITEM, f"  {ITEM}", "", f"{ITEM}. End"]
    assert {r["doc_id"] for r in without_contaminated(docs_of(texts), benchmark).collect()} == {1, 2, 3, 5}
    cut = {r["doc_id"]: r["text"] for r in without_spans(docs_of(texts), benchmark).collect()}
    assert cut == {0: "Keep this. And this.", 1: "clean", 2: None, 3: "x " * 5000, 4: "  ", 5: "", 6: "End"}


def test_odd_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(None, "a row without an id"), (1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    kept = without_contaminated(odd_docs, benchmark)
    assert kept.schema == odd_docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {4, 5, 6, 7, 8, 9, 10, 11} and kept.count() == 9
    assert without_spans(odd_docs, benchmark).count() == odd_docs.count()
    assert without_contaminated(no_docs, benchmark).isEmpty()
    assert without_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
