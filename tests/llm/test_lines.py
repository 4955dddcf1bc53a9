import random

from shoplens.llm.lines import SIMILARITY, repeated_lines, similar_pairs, similarity, without_repeated_lines


def made_up_line(draw, n=120):
    return "".join(draw.choice("abcdefghijklmnop ") for _ in range(n)).strip() + "."


def test_similar_lines_go_and_others_stay(docs_of):
    draw = random.Random(6)
    lines = [made_up_line(draw) for _ in range(60)]
    near = [line[:40] + "#" + line[41:] for line in lines]
    assert all(similarity(a, b) >= 0.8 for a, b in zip(lines, near))
    texts = [f"{lines[i]}\n\n  {near[i]}\nshort {i}\nsame" for i in range(30)] + [f"{near[i]}\n{lines[i + 30]}\nshort" for i in range(30)]
    kept = [r["text"] for r in without_repeated_lines(docs_of(texts)).orderBy("doc_id").collect()]
    expected = [f"{lines[i]}\n\nshort {i}" + "\nsame" * (i == 0) for i in range(30)] + [f"{lines[i + 30]}" + "\nshort" * (i == 0) for i in range(30)]
    assert sum(a == b for a, b in zip(kept, expected)) >= 58    # a pair is missed now and then


def test_similar_lines_among_many_from_one_template(docs_of):
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    template = letters(171)
    heads = [letters(8) for _ in range(700)]
    first, second = ([template + head + letters(21) for head in heads] for _ in range(2))
    assert all(similarity(a, b) >= 0.8 for a, b in zip(first, second))
    assert all(similarity(a, b) < 0.8 for a, b in zip(first, first[1:]))
    found = {r["doc_id"]: r["repeated"] for r in repeated_lines(docs_of(["\n".join(x) for x in zip(first, second)])).collect()}
    assert sum(places == [1] for places in found.values()) >= 0.96 * len(heads)     # so many share a band
    assert not any(0 in places for places in found.values())


def by_hand(texts):
    """The places of lines that are linked to an earlier one, by comparing all pairs."""
    lines = [(i, k, line.strip()) for i, text in enumerate(texts) for k, line in enumerate(text.split("\n")) if line.strip()]
    group = list(range(len(lines)))
    pairs = [(x, y) for y in range(len(lines)) for x in range(y) if similarity(lines[x][2], lines[y][2]) >= SIMILARITY]
    for _ in lines:
        for x, y in pairs:
            group[x] = group[y] = min(group[x], group[y])
    return {(i, k) for n, (i, k, _) in enumerate(lines) if group[n] != n}


def test_same_as_all_pairs(docs_of):
    draw, texts = random.Random(4), []
    for _ in range(12):
        line = made_up_line(draw, draw.choice([6, 60, 300]))
        copies = [line, line] + ["".join(draw.choice("xyz") if draw.random() < share else c for c in line) for share in (0.002, 0.005, 0.01, 0.03)]
        texts.append("\n".join(copies))
    draw.shuffle(texts)
    found = {(r["doc_id"], place) for r in repeated_lines(docs_of(texts)).collect() for place in r["repeated"]}
    expected = by_hand(texts)
    assert found <= expected and len(found) >= 0.95 * len(expected)     # a pair is missed now and then


def test_pairs_by_hashes_are_those_by_text():
    draw = random.Random(5)
    lines = [made_up_line(draw, n) for n in (3, 9, 80, 80, 400)]
    pairs = [(x, y[:i] + "#" * (i % 3) + y[i + i % 3:]) for x in lines for y in lines for i in range(0, 60, 7)]
    found = similar_pairs(*map(list, zip(*pairs)), SIMILARITY)
    assert found.tolist() == [similarity(x, y) >= SIMILARITY for x, y in pairs] and found.any() and not found.all()


def test_odd_rows(odd_docs, no_docs):
    kept = without_repeated_lines(odd_docs)
    assert kept.schema == odd_docs.schema and kept.count() == odd_docs.count()
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts[1].startswith("one two") and texts[2] == "" and texts[5] is None and texts[4] == "" and texts[6] == "  \n "
    assert repeated_lines(no_docs).isEmpty() and without_repeated_lines(no_docs).isEmpty()
