import random

from clickweave.llm.repeated_lines import without_repeats
from tests.llm.data import ODD_TEXTS, documents, odd_documents, prose


def plain(texts):
    """Walk the texts in order, keeping a line only when it is new or blank."""
    seen, out = set(), []
    for text in texts:
        left = []
        for line in text.splitlines(keepends=True):
            key = " ".join(line.lower().split())
            if key:
                if key in seen:
                    continue
                seen.add(key)
            left.append(line)
        out.append("".join(left))
    return out


def test_results_equal_a_walk_through_all_texts(spark):
    shared = [prose(i, 60) for i in range(4)]
    texts = [
        f"{prose(10, 30)}\n{shared[0]}\nshort line\nshort line",
        f"{shared[0].upper()}\n{prose(11, 30)}\n\n{shared[1]}",
        f"{shared[1]}  \n{shared[1]}\n{shared[2]}\n",
        shared[2],
        f"é\U0001f600 {shared[3]}\n{shared[0]}\n{prose(12, 5)}",
    ]
    rows = {r.doc_id: r for r in without_repeats(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(5)] == plain(texts)
    assert [rows[i].n_removed for i in range(5)] == [1, 1, 2, 1, 1]
    for i, text in enumerate(texts):
        assert "".join(text[s.start : s.end] for s in rows[i].kept) == rows[i].text


def test_short_lines_and_rewrapped_paragraphs_are_repeats(spark):
    passage = prose(5, 12).split()
    wrapped = lambda n: "\n".join(" ".join(passage[i : i + n]) for i in range(0, 12, n))
    texts = [
        f"Read more\n\n{wrapped(4)}\n\nfirst end",
        f"second start\nread  MORE\n\n{wrapped(3)}\n\nsecond end",
        f"{wrapped(12)}\nthird end",
    ]
    rows = {r.doc_id: r for r in without_repeats(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(3)] == [texts[0], "second start\n\n\nsecond end", "third end"]
    assert [rows[i].n_removed for i in range(3)] == [0, 2, 1]


def test_passages_within_lines_are_repeats(spark):
    passage, short = prose(20, 50), prose(21, 49)
    texts = [
        f"{prose(22, 40)} {passage} {short} {prose(23, 70)}",
        f"é\U0001f600 before {passage.upper()} after",
        "start\n" + passage.replace(" ", "\n", 20) + " end",
        f"one {short} two",
        f"three {prose(24, 20)} {prose(25, 60)} four {prose(25, 60)} five",
    ]
    rows = {r.doc_id: r for r in without_repeats(documents(spark, texts)).collect()}
    left = [texts[0], "é\U0001f600 before  after", "start\n end", texts[3], f"three {prose(24, 20)} {prose(25, 60)} four  five"]
    assert [rows[i].text for i in range(5)] == left


def test_passages_equal_those_of_all_windows(spark):
    rng = random.Random(3)
    parts = [prose(100 + i, rng.randint(20, 90)) for i in range(25)]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(60)] + ["a " * 300, "b a " * 90]
    seen, want = set(), []
    for text in texts:
        words = text.split()
        gone = set()
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            if window in seen:
                gone.update(range(i, i + 50))
            seen.add(window)
        whole = text in texts[: len(want)]
        want.append([] if whole else [w for i, w in enumerate(words) if i not in gone])
    rows = {r.doc_id: r for r in without_repeats(documents(spark, texts)).collect()}
    assert [rows[i].text.split() for i in range(len(texts))] == want


def test_odd_rows_and_an_empty_table(spark):
    rows = without_repeats(odd_documents(spark)).collect()
    key = lambda t: (t is None, t or "")
    assert sorted((r.text for r in rows), key=key) == sorted(ODD_TEXTS, key=key)
    assert without_repeats(odd_documents(spark).limit(0)).count() == 0
