"""Repeated and near-equal lines against a comparison of all pairs."""

import random

from tickcast.llm.lines import EDIT_CHARACTERS, document_lines, drop_repeated_lines, line_links, repeated_lines


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def test_lines_equal_all_pairs(spark):
    # Made-up lines, most of them small changes of a few others, with characters of several bytes.
    rng = random.Random(8)
    base = ["".join(rng.choice("abcé日 ") for _ in range(n)) for n in (19, 20, 21, 35, 60, 200)]

    def change(line):
        i = rng.randrange(len(line))
        return rng.choice([line, line[:i] + line[i + 1 :], line[:i] + "é" + line[i:], line[:i] + "x" + line[i + 1 :]])

    texts = ["\n".join(change(change(rng.choice(base)) or "a") for _ in range(rng.randrange(1, 6))) for _ in range(60)]
    texts += [None, "", "\n\n", " \n \n", "short\nshort\nshorT", "x" * 50_000 + "\n" + "x" * 50_001, texts[0], texts[0] + "\n"]
    seen, gone = [], set()
    for i, text in enumerate(texts):
        for j, line in enumerate((text or "").split("\n")):
            if line.strip():
                near = lambda x: min(len(line), len(x)) >= EDIT_CHARACTERS - 1 and one_edit(line, x)
                if any(x == line or near(x) for x in seen):
                    gone.add((i, j))
                seen.append(line)
    documents = spark.createDataFrame([(i, t, 5, "s") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, line string")
    assert {(r.doc, r.line) for r in repeated_lines(documents).collect()} == gone
    got = {r.doc_id: r for r in drop_repeated_lines(documents).collect()}
    for i, text in enumerate(texts):
        lines = [x for j, x in enumerate((text or "").split("\n")) if (i, j) not in gone]
        if not any(g[0] == i for g in gone):
            assert got[i].text == text and got[i].n_chars == 5
        elif "".join(lines).strip():
            assert got[i].text == "\n".join(lines) and got[i].n_chars == len(got[i].text)
        else:
            assert i not in got


def test_links_name_the_earlier_lines(spark):
    # Made-up lines: a copy, lines one edit from the first, and two that are two edits apart.
    first = "a line of some length"
    texts = [first, f"{first}\n{first}!", f"{first}?\nsomething else", f"{first}!", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc, r.line, *r.earlier) for r in line_links(documents).collect()}
    assert got == {(1, 0, 0, 0), (1, 1, 0, 0), (2, 0, 0, 0), (2, 0, 1, 1), (3, 0, 1, 1)}


def test_every_document_has_its_links(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    got = document_lines(spark, folder).toPandas().set_index("doc_id")
    assert len(got) == documents.count() and (got["n_links"] >= got["n_repeated"]).all()
    assert got["n_repeated"].sum() == repeated_lines(documents).count() > 0


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
