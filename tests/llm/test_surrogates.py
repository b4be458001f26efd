"""Surrogates keep type, format and identity, and never collide. All personal data here is made up."""

import re

from relform.llm import surrogates

KEY = b"test key"


def test_formats_are_kept():
    for text, shape in (
        ("call +1 (017) 555-7713 now", r"call \+1 \(\d{3}\) \d{3}-\d{4} now"),
        ("card 4111 1111 1111 1111.", r"card 4\d{3} \d{4} \d{4} \d{4}\."),
        ("from 97.51.17.173, ok", r"from (\d{1,3}\.){3}\d{1,3}, ok"),
        ("thinbleing.27@mail6.example.com", r"[a-z]{10}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com"),
        ("met Anna Schmidt there", r"met (Anna|Maria|Julia|Emma|Laura|Sarah|Clara|Sofia|Elena|Alice|Marie|Carmen) [A-Z][a-z]+ there"),
        ("это Иван Петров", r"это (Иван|Павел|Сергей|Андрей|Дмитрий|Николай|Михаил|Алексей) [А-Я][а-я]+"),
    ):
        (first, last, kind, value, found), = surrogates.mentions_in(text)
        new = surrogates.as_written(surrogates.surrogate_of(kind, value, 0, KEY), kind, found)
        changed = text[:first] + new + text[last:]
        assert re.fullmatch(shape, changed) and new != found, changed


def test_valid_card_numbers_stay_valid():
    card = surrogates.surrogate_of("card", "4111111111111111", 0, KEY)
    assert surrogates.luhn_digit(card[:-1]) == card[-1]


def test_one_entity_one_surrogate_in_all_documents(spark):
    texts = [
        "Ann.1@mail.example.com and ANN.1@mail.example.com", "ann.1@mail.example.com", "ann.1@mail.example.com",
        "1 017 555 7713 / +1 (017) 555-7713", "nothing here", "", None, "x " * 100_000 + "ann.1@mail.example.com",
    ]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, value string")
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs, KEY).collect()}
    assert len(rows) == len(texts) and {r.value for r in rows.values()} == {"kept"}
    mail = rows[1].text
    assert mail != texts[1] and rows[2].text == mail and rows[7].text == "x " * 100_000 + mail
    assert rows[0].text.lower() == f"{mail} and {mail}"
    first, second = rows[3].text.split(" / ")
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second) != "10175557713"
    assert [rows[k].text for k in (4, 5, 6)] == ["nothing here", "", None]
    assert surrogates.replace_personal_data(docs.limit(0), KEY).count() == 0


def test_collisions_are_drawn_again(spark, monkeypatch):
    """With ten surrogates at each attempt, most entities collide at first."""
    narrow = lambda kind, value, attempt, key: str(attempt * 10 + int(value) % 10)
    monkeypatch.setattr(surrogates, "surrogate_of", narrow)
    draw = surrogates.assign_surrogates.__globals__
    assert draw["surrogate_of"] is narrow
    entities = [("card", str(k)) for k in range(200, 240)] + [("card", "3")]
    df = spark.createDataFrame(entities, "kind string, value string")
    proposals = {v: surrogates.surrogate_of("card", v, 0, KEY) for _, v in entities}
    assert len(set(proposals.values())) == 10
    got = {r.value: r.surrogate for r in surrogates.assign_surrogates(df, KEY).collect()}
    assert got.keys() == set(proposals)
    assert len(set(got.values())) == len(got) and not set(got.values()) & got.keys()


def people(text, **names):
    return [(found, value) for _, _, kind, value, found in surrogates.mentions_in(text, **names) if kind.startswith("person")]


def test_whole_names_are_found():
    for text, found, value in (
        ("met Olivia Brown there", "Olivia Brown", "Olivia Brown"),
        ('"Anna Schmidt" said', "Anna Schmidt", "Anna Schmidt"),
        ("(Anna Schmidt)", "Anna Schmidt", "Anna Schmidt"),
        ("Peter O'Brien's car", "Peter O'Brien", "Peter O'Brien"),
        ("Peter O’Brien", "Peter O’Brien", "Peter O'Brien"),
        ("Anna Maria Schmidt left", "Anna Maria Schmidt", "Anna Schmidt"),
        ("by John F. Kennedy.", "John F. Kennedy", "John Kennedy"),
        ("by John Fitzgerald Kennedy.", "John Fitzgerald Kennedy", "John Fitzgerald"),
        ("Jean-Pierre Müller-Lang ist", "Jean-Pierre Müller-Lang", "Jean-Pierre Müller-Lang"),
        ("Ludwig van der Berg", "Ludwig van der Berg", "Ludwig Berg"),
        ("David Paul came", "David Paul", "David Paul"),
        ("ANNA SCHMIDT", "ANNA SCHMIDT", "Anna Schmidt"),
        ("Иван Петрович Сидоров", "Иван Петрович Сидоров", "Иван Сидоров"),
    ):
        assert people(text) == [(found, value)], text
    assert people("Anna went, Peter too. Brown bread") == []
    assert [m[2] for m in surrogates.mentions_in("Anna Anna.Schmidt@mail.example.com")] == ["email"]
    assert people("Emma Brown Wins. She wins") == [("Emma Brown", "Emma Brown")]


def test_surnames_alone_stand_for_the_person():
    text = "Brown? Olivia Brown and Peter Schmidt met. Ms Brown left, Schmidt's car stayed. Paul Brown came; Brown sat."
    olivia, peter, paul = "Olivia Brown", "Peter Schmidt", "Paul Brown"
    assert [value for _, value in people(text)] == [olivia, olivia, peter, olivia, peter, paul, paul]


def test_names_of_the_caller(spark):
    docs = spark.createDataFrame([("Zorabel Brown came. Then Brown left.",)], "text string")
    assert surrogates.replace_personal_data(docs, KEY).first().text == docs.first().text
    new = surrogates.replace_personal_data(docs, KEY, first_names={("latin", "female"): ["Zorabel"]}).first().text
    whole, surname = re.fullmatch(r"\w+ (\w+) came\. Then (\w+) left\.", new).groups()
    assert whole == surname != "Brown"


def test_ordinary_numbers_stay():
    for text in (
        "2020-03-01 12:30:45", "3.14159265358979", "order 100200300400", "1 234 567 890 people", "ISBN 978-3-16-148410-0",
        "ISBN 9783161484100", "seasons 2020-2021 2022-2023", "id 9807915762804490", "01.02.2020 12:30", "version 999.999.999.999",
    ):
        assert list(surrogates.mentions_in(text)) == [], text
    for text, kind in (
        ("phone: 100200300400", "phone"), ("Tel. 030 1234567", "phone"), ("01 23 45 67 89", "phone"), ("017-555-7713", "phone"),
        ("+49 30 1234567", "phone"), ("4111-1111-1111-1111", "card"), ("378282246310005", "card"), ("3782 822463 10005", "card"),
    ):
        assert [m[2] for m in surrogates.mentions_in(text)] == [kind], text


def test_short_addresses_of_a_domain_stay_distinct(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    docs = spark.createDataFrame([(f"{c}@example.com", c, 1, "x") for c in letters], "text string, _mentions string, _digest int, _changes string")
    rows = surrogates.replace_personal_data(docs, KEY).collect()
    assert len({r.text for r in rows}) == 26 and not {r.text for r in rows} & {f"{c}@example.com" for c in letters}
    assert {(r._mentions, r._digest, r._changes) for r in rows} == {(c, 1, "x") for c in letters}


def test_people_are_found_by_context():
    assert people("Mr Giovanni Rossi came, Rossi left") == [("Giovanni Rossi", "Giovanni Rossi"), ("Rossi", "Giovanni Rossi")]
    assert people("Frau Dr. Özdemir sagt") == [("Özdemir", "Özdemir")]
    assert people("Brown, Olivia\nSchmidt, Peter") == [("Brown, Olivia", "Olivia Brown"), ("Schmidt, Peter", "Peter Schmidt")]
    assert people("from Victoria Station, a Grace Period") == []
    new = surrogates.as_written("Anna Banalin", "person latin female", "Brown, Olivia")
    assert new == "Banalin, Anna"
