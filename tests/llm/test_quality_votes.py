"""Text traits against a plain-Python version, and the votes' probabilities on made-up good and bad texts."""

import random
import re
from collections import Counter

from tests.llm.helpers import documents, prose
from turnstile.llm import quality_votes as Q


def plain_traits(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    inside = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def test_traits_equal_a_plain_count(spark):
    rng = random.Random(3)
    few = ["a", "b", "c\n", "\n", " ", "\t", "d|", "é", "日本", "\x0b", "\xa0", "\x1c", "X"]
    texts = [None, "", " \n\t", "one", "\n\na\n a\na\n", prose(1, 30) + "\n" + prose(1, 30), "a " * 500,
             "x " * 7, "x " * 8, "x " * 9, "\r\n".join(["same line"] * 4), "w" * 100_000, prose(2, 50_000, vocabulary=50)]
    texts += ["".join(rng.choice(few) + rng.choice(["", " "]) for _ in range(rng.randrange(200))) for _ in range(300)]
    found = {r["doc_id"]: r for r in Q.text_traits(documents(spark, list(enumerate(texts)))).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        r = found[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_traits(text), text


def test_several_bad_votes_drop_a_text_and_clean_texts_stay(spark):
    clean = [(k, prose(k, 60 + k % 200, vocabulary=2000).capitalize() + ".") for k in range(300)]
    marked = [(k, " ".join(w + "***%%%" for w in prose(k, 80).split())) for k in range(300, 330)]  # made-up junk for the test
    shouted = [(k, " ".join(w.upper() + "!!" for w in "some words that are long enough".split() * 2) + f" {k} "
                + " ".join(chr(65 + j % 26) * 5 + "!!" for j in range(k % 40, k % 40 + 26))) for k in range(330, 360)]
    rows = Q.judge_quality(documents(spark, clean + marked + shouted + [(998, None), (999, "too short"), (999, "too short")])).collect()
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert len(rows) == 363 and kept == {k for k, _ in clean}
    assert all(0 <= r["quality"] <= 1 for r in rows)
    assert all(r["base_failed"] for r in rows if r["doc_id"] >= 998)


def test_a_clean_corpus_is_not_split_and_an_empty_one_gives_no_rows(spark):
    clean = [(k, prose(k, 100, vocabulary=2000)) for k in range(100)]
    assert Q.judge_quality(documents(spark, clean)).where("kept").count() == 100
    assert Q.judge_quality(documents(spark, [])).count() == 0


def test_reliabilities_are_recovered_from_agreement():
    rng = random.Random(5)
    rules = {"a": (0.3, 0.95), "b": (0.4, 0.9), "c": (0.2, 0.98), "d": (0.5, 0.99)}
    seen = Counter()
    for _ in range(20_000):
        good = rng.random() < 0.7
        seen[tuple(int(rng.random() < rules[r][good]) if rng.random() < 0.8 else None for r in rules)] += 1
    found = Q.estimate(list(seen.items()), list(rules), steps=200)
    assert abs(found.good - 0.7) < 0.05
    for rule, (on_bad, on_good) in rules.items():
        assert abs(found.votes[rule][0] - on_bad) < 0.08 and abs(found.votes[rule][1] - on_good) < 0.05
