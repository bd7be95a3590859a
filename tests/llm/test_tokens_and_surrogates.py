"""Tokens per section and surrogates on small made-up texts; no value in them is real."""

import re
from collections import defaultdict

import pytest

from tests.llm.helpers import documents, prose
from turnstile.llm.attribution import section_tokens
from turnstile.llm.packing import default_tokenizer
from turnstile.llm.surrogates import GIVEN_NAMES, replace_personal_data, surrogate
from turnstile.llm.tokens import load_encoding

KEY = b"k" * 32


def test_sections_share_out_all_tokens(spark):
    texts = [None, "", "one line", "é\n\n\nb\n", "\n", prose(1, 9000).replace("w7", "\n"), "a \n\n b", ""]
    found = defaultdict(list)
    for r in section_tokens(documents(spark, list(enumerate(texts))), default_tokenizer()).collect():
        found[r.doc_id].append(r)
    encoding = load_encoding(default_tokenizer())
    for k, text in enumerate(texts):
        own, lines = sorted(found[k], key=lambda r: r.section), (text or "").split("\n")
        lengths = [len(x) + 1 for x in lines[:-1]] + [len(lines[-1])] * (lines[-1] != "" or len(lines) == 1)
        assert [r.n_chars for r in own] == lengths
        assert [r.start for r in own] == [sum(lengths[:j]) for j in range(len(lengths))]
        assert sum(r.n_tokens for r in own) == len(encoding.encode_ordinary(text or ""))


def test_surrogates_keep_format_and_stay_distinct():
    numbers = {surrogate("number", f"+49 {k:07d}", KEY) for k in range(3000)}
    assert len(numbers) == 3000 and all(n[0] == "+" and n[3] == " " and n[4:].isdigit() for n in numbers)
    assert surrogate("name", "Mary", KEY) in set(GIVEN_NAMES[1]) - {"Mary"}
    assert all(int(p) < 256 for p in surrogate("ip", "10.0.0.255", KEY).split("."))


@pytest.mark.parametrize("name", ["李伟", "李", "محمد علي", "משה", "Øü", "ß", "É", "İpek", "सुनील", "김철수", "B", "O'Brien", "Ан-Ёж"])
def test_no_name_stays_as_it_is(name):
    made = surrogate("name", name, KEY)
    assert len(made) == len(name)
    assert all(a != b for a, b in zip(re.split("[ '-]", made), re.split("[ '-]", name)))


def test_short_names_stay_distinct_and_change():
    names = [a + b for a in "abcdefghijklmnopqrstuvwxyzéø" for b in "abcdefghijklmnopqrstuvwxyz"]
    made = [surrogate("name", name, KEY) for name in names]
    assert len(set(made)) == len(names) and not any(a == b for a, b in zip(made, names))


def test_all_mentions_of_a_name_get_one_surrogate(spark):
    """The people in these texts are made up."""
    rows = [(1, "Mrs. Anna Weber came. Anna Weber said so; WEBER, Anna. Webers stay. Write to Anna@weber.example"),
            (2, "Dr. 李伟, 后来李伟说"), (3, "Dr. Анна Ёлкина, Ёлкина"), (4, "Dr. सुनील. सुनील"), (5, "Miss the bus, the last")]
    found = {r.doc_id: r for r in replace_personal_data(documents(spark, rows), "key").collect()}
    words = re.findall(r"\w+", found[1].text)
    first, last = words[1:3]
    assert (first, last) != ("Anna", "Weber") and words[4:6] == [first, last] and words[8:10] == [last.upper(), first]
    assert "Webers stay" in found[1].text and found[1].kinds == ["name"] * 5 + ["email"]
    assert "李伟" not in found[2].text and found[2].text.count(found[2].text[4:6]) == 2
    assert "Анна" not in found[3].text and "Ёлкина" not in found[3].text
    assert "सुनील" not in found[4].text and found[4].text[4:9] == found[4].text[11:]
    assert found[5].text.endswith(" bus, the last")


def test_numbers_that_tell_nothing_stay_and_whole_names_go(spark):
    """Names and numbers are made up."""
    plain = ("On 2020-01-15, 15.01.2020 or 2020-01-15 10:30 it was 3.14159265 in 2018 2019 2020 and 1998-2004; "
             "see how-to-install-python-3-on-linux and part_2_of_the_long_report.")
    rows = [(1, plain), (2, "Dr. Anna Maria Weber called 020 7946 0123 with 550e8400-e29b-41d4-a716-446655440000")]
    found = {r.doc_id: r for r in replace_personal_data(documents(spark, rows), "key").collect()}
    assert found[1].text == plain and found[1].kinds == []
    assert found[2].kinds == ["name", "number", "key"]
    assert not any(word in found[2].text for word in ("Anna", "Maria", "Weber", "7946", "550e8400"))


def test_values_are_replaced_alike_everywhere(spark):
    rows = [(1, "write to ann.b@mail.example.org, or call +44 20 7946 0000."), (2, "ANN.B@mail.example.org password=a9ce33"),
            (3, None), (4, ""), (5, "Nothing here in 2020.")]
    found = {r.doc_id: r for r in replace_personal_data(documents(spark, rows), "key").collect()}
    assert [found[k].kinds for k in range(1, 6)] == [["email", "number"], ["email", "secret"], [], [], []]
    mail = found[1].text.split()[2].rstrip(",")
    assert mail != "ann.b@mail.example.org" and mail == found[2].text.split()[0].lower()
    assert (found[3].text, found[4].text, found[5].text) == (None, "", rows[4][1])
