"""Repeated passages against a plain search over all windows."""

import random
import re

from tickcast.llm.passages import without_repeats


def test_kept_words_equal_a_plain_search(spark):
    # Made-up texts that borrow passages of many lengths from each other and from themselves.
    rng = random.Random(1)
    texts = [None, "", " \n", "a b c"]
    pool = [[f"w{rng.randrange(50)}" for _ in range(200)] for _ in range(4)]
    for _ in range(50):
        words = []
        for _ in range(rng.randrange(1, 5)):
            source, at = rng.choice(pool), rng.randrange(180)
            words += source[at : at + rng.choice([5, 19, 20, 21, 40, 90])] + [f"n{rng.randrange(10**6)}" for _ in range(rng.choice([0, 1, 7]))]
        texts.append(rng.choice([" ", "\n", " \t\x0b"]).join(words))
    texts += [texts[9], "same " * 30000, "é b\x1cc " * 45, texts[9].upper()]
    seen, want = set(), []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        gone = set()
        for i in range(len(words) - 19):
            window = hash(tuple(words[i : i + 20]))
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        want.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    documents = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    got = without_repeats(documents.repartition(5)).orderBy("doc_id").collect()
    assert [tuple(r.kept) for r in got] == want
    assert without_repeats(documents.limit(0)).count() == 0
