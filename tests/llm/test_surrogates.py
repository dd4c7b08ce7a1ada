"""Surrogates keep type, format, identity and distinctness. All personal data here is made up for the test."""

import re

from pyspark.sql import functions as F

from fleetqc.llm import surrogates
from fleetqc.llm.queries import surrogate_key

TEXTS = [
    "Write to Ann.Lee@mail.example.net or ann.lee@mail.example.net, not bob.7@x.org.",
    "Call +1 (017) 555-7713 or +1 017 555 7713, server 97.51.17.173.",
    "Card 4485 1681 1440 7329 and 4485168114407329",
    "Mr. John Baker met Mrs Mary Baker; Mr Baker left. FRAU is no title. Herr MÜLLER too. Господин Иван Петров",
    "Nothing here: version 1.2.3.4.5, 2023-10-23, 12345, a@b, 0x1234 and hash ab12cd34.",
    None,
    "",
    "x" * 60000 + " bob.7@x.org " + "1 " * 20000,
]


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_replaced", F.lit("x"))
    return {r.doc_id: r for r in surrogates.replace_personal_data(docs.repartition(3), key).collect()}


def test_format_identity_and_distinctness(spark):
    got = replaced(spark, TEXTS)
    a, b, c = re.fullmatch(r"Write to (\S+) or (\S+), not (\S+)\.", got[0].text).groups()
    assert a == b != c and all(re.fullmatch(r"[a-p.]+\d\d@example\.com", x) for x in (a, c))
    one, two, ip = re.fullmatch(r"Call (\+\d \(\d{3}\) \d{3}-\d{4}) or (\+\d \d{3} \d{3} \d{4}), server (\d+(?:\.\d+){3})\.", got[1].text).groups()
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", two) != "10175557713" and ip != "97.51.17.173"
    one, two = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}) and (\d{16})", got[2].text).groups()
    digits = [int(x) for x in reversed(two)]
    assert one.replace(" ", "") == two
    assert (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10 == 0
    names = re.fullmatch(r"Mr\. (\w+us) (\w+) met Mrs (\w+ina) (\w+); Mr (\w+) left\. FRAU is no title\. Herr ([A-Z]+) too\. Господин ([А-я]+ан) ([А-я]+ов)", got[3].text)
    assert names and names[2] == names[5] and not re.search("John|Mary|Baker|MÜLLER|Иван|Петров", got[3].text)
    assert [got[i].text for i in (4, 5, 6)] == TEXTS[4:7] and got[4].n_replaced == 0
    assert got[7].text == TEXTS[7].replace("bob.7@x.org", c)
    assert replaced(spark, TEXTS[:1], "other")[0].text != got[0].text


def test_one_surname_and_names_of_many_parts(spark):
    got = replaced(spark, ["Mr Baker and Mrs Baker", "Mr John Ronald Smith", "Call 555 123 4567", "1 555 123 4567 8"])
    one, two = re.fullmatch(r"Mr (\w+) and Mrs (\w+)", got[0].text).groups()
    assert one == two != "Baker"
    assert re.fullmatch(r"Mr \w+us \w+us \w+", got[1].text) and not re.search("John|Ronald|Smith", got[1].text)
    assert re.fullmatch(r"Call \d{3} \d{3} \d{4}", got[2].text) and "555 123 4567" not in got[2].text
    assert got[3].n_replaced == 0


def test_later_mentions_without_title(spark):
    texts = [
        "Mr John Smith called. Smith said no, SMITH's brother too; John left with Jane Smithson.",
        "Dr Anna Weiss-Lang met Prof. Dr. J. K. O'Brien. Anna and O'Brien agreed.",
        "Smith and Anna are in no other document's list.",
    ]
    got = replaced(spark, texts)
    first = re.fullmatch(r"Mr (\w+us) (\w+) called\. (\w+) said no, (\w+)'s brother too; (\w+) left with Jane Smithson\.", got[0].text)
    assert first and first[2] == first[3] == first[4].capitalize() != "Smith" and first[4].isupper() and first[1] == first[5]
    second = re.fullmatch(r"Dr (\w+ina) (\w+) met Prof\. Dr\. J\. K\. (\w+)\. (\w+) and (\w+) agreed\.", got[1].text)
    assert second and second[1] == second[4] and second[3] == second[5]
    assert got[0].n_replaced == 4 and got[1].n_replaced == 4
    assert got[2].text == texts[2] and got[2].n_replaced == 0


def test_long_text_of_names(spark):
    text = "Mrs Mary Baker. " + "Baker-" * 20_000 + " " + "Some Words Here " * 20_000 + "Baker"
    new = replaced(spark, [text])[0].text
    name = re.match(r"Mrs \w+ina (\w+)\. ", new)[1]
    assert new.endswith(f"Here {name}") and new.count("Some Words Here ") == 20_000


def test_very_long_addresses_do_not_exhaust_the_stack(spark):
    got = replaced(spark, ["x@" + ".".join("a" * 40_000), "x@" + "a" * 100_000, "see x@a.example... and y@b."])
    assert re.fullmatch(r"[a-p.]+\d\d@example\.com", got[0].text) and got[1].n_replaced == 0
    assert re.fullmatch(r"see [a-p.]+\d\d@example\.com\.\.\. and y@b\.", got[2].text)


def test_many_names_stay_distinct(spark):
    names = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(900)]
    rows = spark.createDataFrame([("surname male", n) for n in names] * 2, "kind string, entity string")
    found = surrogates.dictionary(rows, "k").collect()
    assert len(found) == len({r.surrogate for r in found}) == 900
    assert not {r.surrogate for r in found} & set(names)


def test_empty_table(spark):
    assert surrogates.replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0


def test_shuffled_surrogates_are_the_same(spark, monkeypatch):
    small = replaced(spark, TEXTS)
    monkeypatch.setattr(surrogates, "BROADCAST_BYTES", 0)
    assert replaced(spark, TEXTS) == small


def test_key_is_never_a_public_one(monkeypatch):
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    assert len(surrogate_key()) == 64 and surrogate_key() != surrogate_key()
    monkeypatch.setenv("SURROGATE_KEY", "own")
    assert surrogate_key() == "own"
