"""Personal data replaced by surrogates that keep a text usable.

E-mail addresses, phone and card numbers, IP addresses and person names are found in whole
texts and replaced by others of the same type and format; names keep gender and script.
Names start with a first name of a list, which callers can replace by a longer one. A
surrogate depends only on a secret key and on whom or what it stands for, however that is
written, so everything said about one person stays about one person across all documents.

Two different entities never get the same surrogate, and none gets one that is a real
entity elsewhere: Spark compares all proposals, and those that collide are drawn again.
"""

from __future__ import annotations

import bisect
import hmac
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.session import materialize

#: First names of surrogates by script and gender; surnames are built from the script's syllables.
FIRST_NAMES = {
    ("latin", "female"): "Anna Maria Julia Emma Laura Sarah Clara Sofia Elena Alice Marie Carmen",
    ("latin", "male"): "Peter Thomas Daniel Martin David Paul Lucas Simon Carlos Jean Robert Michael",
    ("cyrillic", "female"): "Анна Мария Елена Ольга Ирина Наталья Светлана Татьяна",
    ("cyrillic", "male"): "Иван Павел Сергей Андрей Дмитрий Николай Михаил Алексей",
}
#: Common first names, by which people are found unless the caller has a fuller list.
COMMON_NAMES = {
    ("latin", "female"): (
        "Abigail Ada Adele Agnes Alexandra Alicia Alina Amanda Amélie Amy Ana Andrea Angela Angelika Anita Ann Anne "
        "Annette Antonia Ashley Astrid Audrey Ava Barbara Beatrice Beatriz Birgit Brenda Brigitte Camille Carla Carol "
        "Carolina Caroline Catherine Cecilia Céline Charlotte Chloe Chloé Christa Christina Christine Claire Claudia "
        "Cristina Cynthia Deborah Denise Diana Dolores Donna Doris Dorothy Edith Eleanor Elisa Elisabeth Elizabeth Ella "
        "Elsa Emily Erika Esther Eva Evelyn Fatima Fiona Florence Françoise Frieda Gabriela Gabriele Gisela Gloria Grace "
        "Greta Hannah Heather Heidi Helen Helena Helga Inés Inge Ingrid Irene Isabel Isabella Isabelle Jacqueline Jane "
        "Janet Jennifer Jessica Joan Joanna Johanna Josefina Joyce Juana Judith Julie Juliette Karen Karin Katharina "
        "Katherine Kathleen Kelly Kimberly Laure Lea Léa Lena Lina Linda Lisa Louise Lucía Lucie Lucy Luisa Manon "
        "Margaret Margarita María Marina Marta Martha Martina Mary Mathilde Megan Melissa Mia Michelle Mila Monica "
        "Monika Nancy Natalia Nathalie Nicole Nina Nora Olivia Pamela Patricia Paula Petra Pilar Rachel Rebecca Regina "
        "Renate Rosa Rosario Ruth Sabine Samantha Sandra Sara Sharon Silvia Simone Sophia Sophie Stephanie Susan Susanne "
        "Sylvie Teresa Theresa Ursula Valentina Valérie Vanessa Vera Veronica Victoria Virginia Yvonne Zoe"
    ),
    ("latin", "male"): (
        "Aaron Adam Adrian Alan Alain Albert Alberto Alejandro Alex Alexander Alexandre Alfred Alfredo Ali Álvaro Andreas "
        "Andrés Andrew Anthony Antoine Anton Antonio Arthur Arturo Benjamin Bernard Bernd Brandon Brian Bruno Carl Charles "
        "Christian Christopher Claude Dennis Didier Diego Dieter Dominik Donald Douglas Edgar Eduardo Edward Emil Émile "
        "Enrique Eric Erik Ernst Ethan Étienne Eugene Felipe Felix Fernando Florian Francis Francisco François Frank Franz "
        "Frédéric Friedrich Fritz Gabriel Gary George Georges Gerald Gerhard Gilles Gonzalo Gregory Guillaume Günter Gustav "
        "Hans Harold Harry Heinrich Heinz Helmut Henri Henry Herbert Hermann Horst Hugo Ian Ignacio Isaac Ivan Jack Jacob "
        "Jacques Jaime Jakob James Jan Jason Javier Jeffrey Jeremy Jérôme Jesús Joachim Johann Johannes John Jonas Jonathan "
        "Jorge José Joseph Joshua Juan Julian Julien Jürgen Justin Karl Keith Kenneth Kevin Klaus Konrad Kurt Larry Laurent "
        "Lawrence Leo Leon Leonardo Liam Logan Louis Luc Luca Ludwig Luis Lukas Luke Manfred Manuel Marc Marcel Marco Mario "
        "Mark Markus Mason Mateo Mathieu Matthew Matthias Maurice Max Maximilian Miguel Mohamed Mohammed Moritz Nathan "
        "Nicholas Nicolas Niklas Noah Oliver Olivier Oscar Oskar Otto Pablo Pascal Patrick Pedro Philip Philipp Philippe "
        "Pierre Rafael Rainer Ralf Ralph Ramón Raúl Raymond René Ricardo Richard Roberto Roger Roland Ronald Rudolf Russell "
        "Ryan Samuel Santiago Scott Sean Sebastian Sergio Stefan Stephen Steven Theo Théo Theodor Thierry Timothy Tobias Tom "
        "Tyler Uwe Vicente Victor Vincent Walter Werner Wilhelm William Wolfgang Xavier Yves Zachary"
    ),
    ("cyrillic", "female"): (
        "Александра Алина Алла Анастасия Ангелина Валентина Валерия Варвара Вера Виктория Галина Дарья Диана Евгения "
        "Екатерина Елизавета Зинаида Зоя Инна Кристина Ксения Лариса Лидия Людмила Маргарита Марина Надежда Нина Оксана "
        "Полина Раиса София Софья Тамара Юлия Яна"
    ),
    ("cyrillic", "male"): (
        "Александр Анатолий Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Вячеслав "
        "Геннадий Георгий Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Никита "
        "Олег Пётр Роман Руслан Семён Станислав Степан Тимофей Фёдор Юрий Яков Ярослав"
    ),
}
SYLLABLES = {
    "latin": "ba be do fa ga hol ka la lin ma mo na ner pa ro sa sen ta ver wal".split(),
    "cyrillic": "ба ве го да ев за ки ла ма но ов па ро са та фе хо ша юр ян".split(),
}
DIGIT_KINDS = re.compile(
    r"(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))"
    r"|(?P<card>(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w))"
    r"|(?P<phone>(?<!\w)\+?\(?\d(?:[ ().-]{0,2}\d){8,14}(?!\w))"
)
#: Card numbers are grouped evenly and begin with the digit of an issuer; a check digit ends them.
CARD_SHAPE = re.compile(r"[2-6](?:\d{12,18}|\d{3}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{3}([ -])\d{6}\2\d{5})")
#: How phone numbers are written: international, with an area code in brackets, as 3-3-4 digits,
#: in pairs, or with a leading zero. Dates, decimals and grouped thousands look otherwise.
PHONE_SHAPE = re.compile(
    r"\+.*|\(\d{2,5}\).*|(?:1[ .-])?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ -]\d(?:[ -]?\d){4,9}"
)
#: Any number after one of these words is a phone number.
PHONE_WORD = re.compile(r"\b(?:phone|tele?ph?one?|tel|telefon|teléfono|téléphone|mobile|móvil|cell|handy|fax|call|тел|телефон)\b\W{0,3}(?:\w+\W{1,2})?$", re.I)
#: Titles before a name, by gender.
TITLES = {"male": "Mr|Mister|Herr|Herrn|Monsieur|Señor|Sr|Signor|Don", "female": "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|Signora|Doña"}
TITLE_WORDS = frozenset("|".join(TITLES.values()).split("|"))
#: Words that make a place or thing of the first name before them.
NO_SURNAMES = frozenset(
    "Airport Avenue Bay Beach Boulevard Bridge Castle Church City College County Day Falls Gardens Hall Hospital House Island "
    "Lake Park Period Place Platz Road School Square Station Straße Street Tower University Valley".split()
)
UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
#: A capitalised word with its hyphenated and apostrophe parts, but without a possessive s.
NAME_WORD = re.compile(rf"(?<![^\W_])[{UPPER}][^\W\d_]*(?:['’-][{UPPER}][^\W\d_]*)*(?![^\W_])")
GAP = r"(?:[ \t\xa0]+|[ \t]*\r?\n[ \t]*)"
PARTICLES = "van|von|der|den|de|la|las|los|le|du|des|del|della|di|da|do|dos|zu|zur|vom|ter|ten|bin|ibn|al|el|af|av"
#: What may follow a first name: initials, particles and names; and a further surname after one.
NEXT_NAME = re.compile(rf"(?:{GAP}(?:{PARTICLES}))*{GAP}(?:[dl]['’])?(?:(?P<initial>[{UPPER}]\.?)(?!\w|['’-])|(?P<word>{NAME_WORD.pattern}))")
FURTHER_NAME = re.compile(rf"[ \t\xa0]+(?:y[ \t\xa0]+)?(?P<word>{NAME_WORD.pattern})")
TITLED = re.compile(rf"\b(?:(?P<male>{TITLES['male']})|(?P<female>{TITLES['female']}))\.?{GAP}(?:(?:Dr|Prof)\.?{GAP})?(?P<name>{NAME_WORD.pattern}(?:(?:{GAP}(?:{PARTICLES}))*[ \t\xa0]+{NAME_WORD.pattern})?)")
#: A surname before the first name, as in lists.
REVERSED = re.compile(rf"(?P<surname>{NAME_WORD.pattern}),[ \t\xa0](?P<first>{NAME_WORD.pattern})(?=[ \t\xa0]*(?:[.;:)\n(]|$))")
PATRONYMIC = re.compile(r".+(?:вич|вна|ична)", re.I)
EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
DIGIT = re.compile(r"\d")
MENTION = T.StructType(
    [T.StructField(name, T.IntegerType()) for name in ("first", "last")]
    + [T.StructField(name, T.StringType()) for name in ("kind", "value", "found")]
)
MAX_ROUNDS = 50


def name_kinds(first_names: Mapping[tuple[str, str], str | Iterable[str]] = COMMON_NAMES) -> dict[str, str]:
    """``person <script> <gender>`` for each first name; those of surrogates are always known.

    Names are given by (script, gender), as a list or separated by blanks.
    """
    kinds = {}
    for names in (first_names, FIRST_NAMES):
        for (script, gender), group in names.items():
            if (script, gender) not in FIRST_NAMES:
                raise ValueError(f"no surrogates for {gender} names in {script} script")
            kinds |= dict.fromkeys((n.title() for n in (group.split() if isinstance(group, str) else group)), f"person {script} {gender}")
    return kinds


NAME_KINDS = name_kinds()


def plain(name: str) -> str:
    """A name as it is compared: in title case, with straight apostrophes."""
    return name.replace("’", "'").title()


def people_in(text: str, kinds: Mapping[str, str]) -> Iterator[tuple[int, int, str, str, str]]:
    """Mentions of people: whole names, and surnames of those whose whole name is in the text.

    Middle names don't tell people apart. A surname alone stands for the person of that name
    mentioned last before it, or else first after it.
    """
    words = [(m.start(), m.end(), plain(m[0])) for m in NAME_WORD.finditer(text)]
    by_surname: dict[str, list[tuple[int, str, str]]] = {}
    end, ordinary = 0, None
    for start, stop, first in words:
        kind = kinds.get(first) or kinds.get(first.split("-")[0])
        if start < end or not kind:
            continue
        names, at = [], stop
        while m := NEXT_NAME.match(text, at):
            at = m.end()
            if m["word"]:
                names.append((plain(m["word"]), at))
                if names[-1][0] not in kinds and not PATRONYMIC.fullmatch(m["word"]):
                    break
        if not names or names[0][0] in NO_SURNAMES:
            continue
        surname, end = names[-1]
        surnames = [surname]
        # A second surname, or the surname after an unusual middle name, but no ordinary word.
        further = None if text[start:end].isupper() else FURTHER_NAME.match(text, end)
        if further and ordinary is None:
            ordinary = {w for w in re.findall(r"[^\W\d_]+", text) if w.islower()}
        if further and further["word"].lower() not in ordinary:
            surnames.append(plain(further["word"]))
            end = further.end()
        value = f"{first} {surname}"
        yield start, end, kind, value, text[start:end]
        for name in surnames:
            by_surname.setdefault(name, []).append((start, kind, value))
    seen = {word for _, _, word in words}  # most texts name nobody, so they are searched no further
    for m in REVERSED.finditer(text) if not seen.isdisjoint(kinds) else ():
        first, surname = plain(m["first"]), plain(m["surname"])
        if (kind := kinds.get(first)) and surname not in kinds:
            by_surname.setdefault(surname, []).append((m.start(), kind, f"{first} {surname}"))
            yield m.start(), m.end(), kind, f"{first} {surname}", m[0]
    for m in TITLED.finditer(text) if not seen.isdisjoint(TITLE_WORDS) else ():
        names = plain(m["name"]).split()
        # People whose whole name is in the text are known by it already.
        if names[-1] not in by_surname and names[0] not in kinds:
            script = "cyrillic" if re.search("[а-яё]", names[-1]) else "latin"
            kind, value = f"person {script} {'male' if m['male'] else 'female'}", " ".join((names[0], names[-1]) if len(names) > 1 else names)
            by_surname[names[-1]] = [(m.start("name"), kind, value)]
            yield *m.span("name"), kind, value, m["name"]
    for people in by_surname.values():
        people.sort()
    if not by_surname:
        return
    for start, stop, word in words:
        parts = [(start, stop, word)]
        if "-" in word and word not in by_surname:
            parts = [(start + m.start(), start + m.end(), m[0]) for m in re.finditer(r"[^-]+", word)]
        for first, last, name in parts:
            if people := by_surname.get(name):
                _, kind, value = people[max(bisect.bisect(people, first, key=lambda p: p[0]) - 1, 0)]
                yield first, last, kind, value, text[first:last]


def mentions_in(text: str | None, kinds: Mapping[str, str] = NAME_KINDS) -> Iterator[tuple[int, int, str, str, str]]:
    """(start, end, kind, entity, as written) of the personal data in a text, from left to right.

    The entity is the same for all ways to write it: numbers are reduced to digits.
    """
    text = text or ""
    found = []
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower(), m[0]) for m in EMAIL.finditer(text)]
    # A name ends where an address begins.
    found += people_in(EMAIL.sub(lambda m: "_" * len(m[0]), text) if found else text, kinds)
    if DIGIT.search(text):
        for m in DIGIT_KINDS.finditer(text):
            value = m[0] if m.lastgroup == "ip" else re.sub(r"\D", "", m[0])
            if is_personal(text, m, value):
                found.append((*m.span(), m.lastgroup, value, m[0]))
    end = 0
    for mention in sorted(found, key=lambda m: (m[0], -m[1])):
        if mention[0] >= end:
            end = mention[1]
            yield mention


def is_personal(text: str, m: re.Match, digits: str) -> bool:
    """Whether a run of digits is what it looks like, and no date, amount, order or book number."""
    if m.lastgroup == "card":
        return bool(CARD_SHAPE.fullmatch(m[0])) and luhn_digit(digits[:-1]) == digits[-1]
    if m.lastgroup == "phone":
        return bool(PHONE_SHAPE.fullmatch(m[0]) or PHONE_WORD.search(text[max(m.start() - 30, 0) : m.start()]))
    return all(int(part) < 256 for part in digits.split("."))


def drawn(key: bytes, *about: object) -> Iterator[int]:
    """Endless keyed numbers from 0 to 65535."""
    block = 0
    while True:
        digest = hmac.digest(key, "\0".join(map(str, (*about, block))).encode(), "sha256")
        yield from (int.from_bytes(digest[k : k + 2]) for k in range(0, 32, 2))
        block += 1


def luhn_digit(digits: str) -> str:
    """Check digit that follows ``digits`` in a card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate_of(kind: str, value: str, attempt: int, key: bytes) -> str:
    """A keyed replacement of the same type and shape; each attempt gives another."""
    draw = drawn(key, kind, value, attempt)

    def like(text: str, draw: Iterator[int]) -> str:
        return "".join(
            str(next(draw) % 10) if c.isdigit() else chr(97 + next(draw) % 26) if c.isalpha() else c for c in text
        )

    if kind == "email":
        local, _, domain = value.partition("@")
        name, _, top = domain.rpartition(".")
        # Short names run out within a domain, so later attempts make them longer.
        return f"{like(local + 'x' * (attempt // 3), draw)}@{like(name, drawn(key, 'domain', domain))}.{top}"
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if kind.startswith("person"):
        _, script, gender = kind.split()
        names, syllables = FIRST_NAMES[script, gender].split(), SYLLABLES[script]
        surname = "".join(syllables[next(draw) % len(syllables)] for _ in range(3 + attempt // 3))
        return f"{names[next(draw) % len(names)]} {surname.capitalize()}"
    if kind == "card":
        body = value[0] + like(value[1:-1], draw)
        valid = luhn_digit(value[:-1]) == value[-1]
        return body + (luhn_digit(body) if valid else str(next(draw) % 10))
    return value[0] + like(value[1:], draw)


def as_written(surrogate: str, kind: str, found: str) -> str:
    """The surrogate in the format of a mention: its separators, its capitals, or its surname only."""
    if kind in ("card", "phone"):
        digits = iter(surrogate)
        return "".join(next(digits) if c.isdigit() else c for c in found)
    if kind.startswith("person") and len(found.split()) == 1:
        surrogate = surrogate.split()[-1]
    elif kind.startswith("person") and "," in found:
        surrogate = ", ".join(reversed(surrogate.split()))
    return surrogate.upper() if found.isupper() else surrogate


def find_mentions(text_col: str, kinds: Mapping[str, str]) -> Column:
    """The mentions of each text, with people found by the first names in ``kinds``."""

    @F.arrow_udf(T.ArrayType(MENTION))
    def find(texts: pa.Array) -> pa.Array:
        types = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string())
        rows = [[dict(zip(MENTION.names, m)) for m in mentions_in(t.as_py(), kinds)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct(list(zip(MENTION.names, types)))))

    return find(text_col)


@F.arrow_udf(T.StringType())
def written(surrogates: pa.Array, kinds: pa.Array, found: pa.Array) -> pa.Array:
    return pa.array(map(as_written, surrogates.to_pylist(), kinds.to_pylist(), found.to_pylist()), pa.string())


@F.arrow_udf(T.StringType())
def rewritten(texts: pa.Array, changes: pa.Array) -> pa.Array:
    def rewrite(text: str, spans: list[dict]) -> str:
        parts, end = [], 0
        for span in spans:
            parts += [text[end : span["first"]], span["text"]]
            end = span["last"]
        return "".join([*parts, text[end:]])

    return pa.array((rewrite(t.as_py(), c.as_py()) for t, c in zip(texts, changes)), pa.string())


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate) for distinct entities (kind, value), free of collisions.

    Of several entities that draw one surrogate, the first in order keeps it; the others,
    and those that drew a real entity or one already given, draw again.
    """
    taken = entities.select("kind", F.col("value").alias("surrogate"))
    open_, settled = entities, None
    for attempt in range(MAX_ROUNDS):

        @F.arrow_udf("string")
        def propose(kinds: pa.Array, values: pa.Array) -> pa.Array:
            rows = zip(kinds.to_pylist(), values.to_pylist())
            return pa.array((surrogate_of(kind, value, attempt, key) for kind, value in rows), pa.string())

        proposed = open_.withColumn("surrogate", propose("kind", "value"))
        given = materialize(
            proposed.join(taken, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate")
        )
        settled = given if settled is None else settled.union(given)
        open_ = materialize(open_.join(given, ["kind", "value"], "left_anti"))
        if open_.isEmpty():
            return settled
        taken = taken.union(given.select("kind", "surrogate"))
    raise RuntimeError("more entities of one format than it has surrogates")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    while name in docs.columns:
        name += "_"
    return name


def replace_personal_data(
    docs: DataFrame, key: bytes, text_col: str = "text",
    first_names: Mapping[tuple[str, str], str | Iterable[str]] = COMMON_NAMES,
) -> DataFrame:
    """``docs`` with surrogates in ``text_col``; all other columns stay as they are.

    People are found by ``first_names``, given by (script, gender) as in ``COMMON_NAMES``.

    Documents without personal data, with empty or with null text come back unchanged and
    are not shuffled. Repeated rows stay repeated.
    """
    listed, digest, changes_col = (unused(docs, name) for name in ("_mentions", "_digest", "_changes"))
    found = docs.withColumn(listed, find_mentions(text_col, name_kinds(first_names)))
    has_any = F.size(listed) > 0
    # Copies of a text have the same changes, so these are worked out once for each text.
    mentions = materialize(
        found.where(has_any).select(F.md5(text_col).alias(digest), F.explode(listed).alias("m"))
        .select(digest, "m.*").distinct()
    )
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    changes = (
        mentions.join(surrogates, ["kind", "value"])
        .select(digest, F.struct("first", "last", written("surrogate", "kind", "found").alias("text")).alias("change"))
        .groupBy(digest).agg(F.array_sort(F.collect_list("change")).alias(changes_col))
    )
    changed = (
        found.where(has_any).withColumn(digest, F.md5(text_col)).join(changes, digest)
        .withColumn(text_col, rewritten(text_col, changes_col))
    )
    return found.where(~has_any).select(docs.columns).union(changed.select(docs.columns))


def document_surrogates(spark: SparkSession, tables_dir: str, key: bytes = b"documents") -> DataFrame:
    """Every document with its personal data replaced."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key)
