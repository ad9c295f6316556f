"""Surrogates keep kind, format and identity; all personal data here is made up for the test."""

import re

import pytest

from carelake.llm import pii

KEY = "test key"


def replaced(spark, texts, key=KEY):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id int, text string, n_entities int")
    rows = {r.doc_id: r for r in pii.replace_personal_data(docs, key).collect()}
    assert len(rows) == len(texts)
    return [(rows[i].text, rows[i].n_entities) for i in range(len(texts))]


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


SHAPES = [
    ("jo.doe_7@mail.example.org", r"[a-z]{2}\.[a-z]{3}_\d@[a-z]{4}\.[a-z]{7}\.org"),
    ("192.168.17.254", r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.(?!$)|$)){4}"),
    ("4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"),
    ("+49 151 2345 6789", r"\+49 \d{3} \d{4} \d{4}"),
    ("(555) 010-4477", r"\(\d{3}\) \d{3}-\d{4}"),
    ("DE89 3704 0044 0532 0130 00", r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d"),
    ("0123456789abcdef0123456789abcdef", r"[0-9a-f]{32}"),
    ("Mrs. Anna Keller", r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]{5}"),
]


@pytest.mark.parametrize("entity, shape", SHAPES)
def test_format_is_kept_and_the_rest_untouched(spark, entity, shape):
    (text, n), = replaced(spark, [f"Ask {entity}, then  stop.\n"])
    assert n == 1
    assert text.startswith("Ask ") and text.endswith(", then  stop.\n")
    new = text[4:-len(", then  stop.\n")]
    assert new != entity and re.fullmatch(shape, new), new


def test_gender_check_digits_and_coreference(spark):
    card = "4111 1111 1111 1111"
    texts = [f"Mrs Anna Keller paid with {card}.", f"{card} belongs to Mrs Anna Keller",
             "Mr John Keller"]
    (first, n), (second, _), (third, _) = replaced(spark, texts)
    assert n == 2
    name, number = re.fullmatch(r"(Mrs \w+ \w+) paid with ([\d ]+)\.", first).groups()
    assert second == f"{number} belongs to {name}"
    assert luhn(number) == luhn(card) == 0
    assert name.split()[1].lower() in pii.GIVEN_NAMES["f"]
    assert third.split()[1].lower() in pii.GIVEN_NAMES["m"]
    assert replaced(spark, texts, "other key")[0][0] != first


def test_distinct_entities_stay_distinct(spark):
    texts = [f"u{i}@example.org 10.0.{i // 250}.{i % 250} +49 30 {1000 + i} {5000 + i}"
             for i in range(1500)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = pii.entities(docs)
    assert found.count() == 4500
    assert pii.surrogate_collisions(found, KEY).count() == 0


def test_names_stay_distinct(spark):
    families = [a + b + c for a in "BDFG" for b in "aeiou" for c in "lnr"]
    texts = [f"Mr {given.title()} {family}" for given in pii.GIVEN_NAMES["m"] for family in families]
    found = pii.entities(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert found.where("entity like 'Mr %'").count() == 900
    assert pii.surrogate_collisions(found, KEY).count() == 0


def test_names_are_the_same_with_and_without_title(spark):
    (text, n), (other, _) = replaced(spark, [
        "Mr John Smith left. Then John Smith and Mr Smith met; Smith spoke to Smithson.",
        "Mr Smith"])
    given, family = re.match(r"Mr (\w+) (\w+) left", text).groups()
    assert (given, family) != ("John", "Smith") and n == 4
    assert text == (f"Mr {given} {family} left. Then {given} {family} and Mr {family} met; "
                    f"{family} spoke to Smithson.")
    assert other == f"Mr {family}"


def test_clean_empty_and_long_texts(spark):
    texts = [None, "", "No one is named here; 12 apples cost 3.50 in 2024.", "word " * 100000,
             "word " * 100000 + "a.b@example.org", "$1 \\1 a.b@example.org $0"]
    got = replaced(spark, texts)
    assert got[:4] == [(t, 0) for t in texts[:4]]
    assert got[4][1] == 1 and got[4][0].startswith(texts[3]) and "a.b@" not in got[4][0]
    assert got[5][0].startswith("$1 \\1 ") and got[5][0].endswith(" $0")
    assert pii.replace_personal_data(
        spark.createDataFrame([], "text string"), KEY).count() == 0


def test_no_name_is_its_own_surrogate(spark):
    names = [a + b for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "aeioubcdkly"]
    found = pii.replace_personal_data(
        spark.createDataFrame([(f"Mr {n}",) for n in names], "text string"), KEY).collect()
    new = [r.text.removeprefix("Mr ") for r in found]
    assert len(set(new)) == len(names) and not any(a == b for a, b in zip(new, names))
