"""Replacement of personal data by keyed surrogates of the same type and format.

E-mail addresses, IP addresses, payment cards, phone numbers and titled names
are found by one pattern, and so are later mentions of a titled name without
its title in the same document. Every distinct entity gets a surrogate that depends
only on the key and the entity, so it stays the same in all documents. A
surrogate that another entity has already, or that is itself a real entity, is
drawn again, so distinct entities stay distinct. Digits are laid into the
format they were found in; names keep their gender, script and case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetqc.llm.matches import pieces
from fleetqc.llm.tables import fixed, texts_of

BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Titles by the gender of the name that follows; with ``either``, the name's ending tells it.
TITLES = {
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Sra", "Госпожа"],
    "either": ["Dr", "Doctor", "Prof", "Professor", "Доктор", "Профессор"],
}
#: One part of a name, such as Smith, O'Brien or Weiss-Lang, without the 's of a possessive.
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:['’-]\p{L}{2,}+){0,3}+"
#: One or more titles and the initials after them, which stay as they are.
TITLE = rf"(?:(?:{'|'.join(sum(TITLES.values(), []))})\.? ){{1,3}}(?:\p{{Lu}}\. ?){{0,3}}"
#: The letters that titles begin with; looking for these first is quicker than trying every title.
INITIALS = "".join(sorted({t[0] for titles in TITLES.values() for t in titles}))
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])[A-Za-z0-9.-]*[A-Za-z0-9-]",
    "ip": rf"(?<![\w.])(?:{BYTE}\.){{3}}{BYTE}(?!\.?\w)",
    "card": r"(?<![\w.+-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\b\d{3}[.-])\d{3,4}[ .-]\d{3,4}(?!\w)|(?<![\d+.-] ?)\b\d{3} \d{3} \d{4}(?! ?\d|\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    "name": rf"(?=[{INITIALS}])(?<!\p{{L}}){TITLE}{NAME}(?: {NAME}){{0,5}}",
}
ANY = "|".join(PATTERNS.values())
#: A capitalized word, which may be a name that the document has with a title elsewhere.
MENTION = rf"(?<!\p{{L}}){NAME}"
#: Syllables of invented surnames, and endings of invented given names, by script and gender.
SYLLABLES = {
    "latin": ["bar", "cor", "dal", "fen", "gar", "hol", "kel", "lin", "mar", "nor", "pel", "ros", "sel", "tor", "val", "wen"],
    "cyrillic": ["бар", "вел", "гор", "дан", "жар", "зор", "кал", "лан", "мар", "нор", "пол", "рос", "сел", "тор", "фед", "юр"],
}
ENDINGS = {
    "latin": {"male": "us", "female": "ina", "surname male": "man", "surname female": "man"},
    "cyrillic": {"male": "ан", "female": "ина", "surname male": "ов", "surname female": "ова"},
}
#: Surrogates are broadcast up to this number of bytes and shuffled beyond it.
BROADCAST_BYTES = 64 << 20


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def entities_in(match: Column) -> Column:
    """The entities of a match in order, each with kind and canonical form; a full name has two."""
    kind = reduce(lambda rest, k: F.when(match.rlike(f"^(?:{PATTERNS[k]})$"), k).otherwise(rest), ["phone", "card", "ip", "email"], F.lit("name"))
    names = F.split(F.regexp_replace(match, f"^{TITLE}", ""), " ")
    by_ending = F.when(F.element_at(names, 1).rlike("[aая]$"), "female").otherwise("male")
    gender = reduce(lambda rest, g: F.when(match.rlike(f"^(?:{'|'.join(TITLES[g])})\\b"), g).otherwise(rest), ["male", "female"], by_ending)
    # Latin surnames are the same for all; Cyrillic ones have a form for each gender.
    surname = F.concat(F.lit("surname "), F.when(F.element_at(names, -1).rlike(r"\p{IsCyrillic}"), gender).otherwise("male"))

    def name(part: Column, i: Column) -> Column:
        last = i == F.size(names) - 1
        return F.struct(F.when(last, surname).otherwise(gender).alias("kind"), F.lower(part).alias("entity"))

    canonical = F.when(kind == "email", F.lower(match)).when(kind == "ip", match).otherwise(_digits(match))
    return F.when(kind == "name", F.transform(names, name)).otherwise(F.array(F.struct(kind.alias("kind"), canonical.alias("entity"))))


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a canonical entity; another ``attempt`` gives another one."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, attempt.cast("string")), 256)
    digits = F.translate(digest, "abcdef", "012345")

    def number(i: int, below: int) -> Column:
        return F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int") % below

    body = F.substring(F.repeat(digits, 2), F.lit(1), F.length(entity) - 1)
    # The last digit of a card makes its Luhn checksum right.
    doubled = F.transform(F.reverse(F.split(body, "")), lambda c, i: F.when(i % 2 == 1, c.cast("int")).otherwise(c.cast("int") * 2))
    luhn = F.aggregate(doubled, F.lit(0), lambda total, n: total + F.coalesce(F.when(n > 9, n - 9).otherwise(n), F.lit(0)))
    card = F.concat(body, ((10 - luhn % 10) % 10).cast("string"))
    local = F.translate(F.substring(digest, F.lit(1), F.least(F.greatest(F.locate("@", entity) - 1, F.lit(4)) + attempt, F.lit(64))), "0123456789", "ghijklmnop")
    email = F.concat(local, F.lit("."), F.substring(digits, 60, 2), F.lit("@example.com"))
    ip = F.concat_ws(".", number(0, 223) + 1, number(1, 256), number(2, 256), number(3, 254) + 1)
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    by_script = []
    for name, syllables in SYLLABLES.items():
        some = F.transform(F.sequence(F.lit(0), attempt + 1), lambda i: F.get(F.array(*map(F.lit, syllables)), F.conv(F.substr(digest, i + 1, F.lit(1)), 16, 10).cast("int")))
        ending = reduce(lambda rest, k: F.when(kind == k, ENDINGS[name][k]).otherwise(rest), ENDINGS[name], F.lit(""))
        by_script.append(F.when(script == name, F.concat(F.array_join(some, ""), ending)))
    phone = F.concat(F.substring(entity, 1, 1), F.substring(digits, F.lit(1), F.length(entity) - 1))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone).otherwise(F.coalesce(*by_script))


def dictionary(entities: DataFrame, key: str) -> DataFrame:
    """A distinct ``surrogate`` for every distinct (``kind``, ``entity``), none of them a real entity."""
    taken = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "entity")) > 1

    def drawn(df: DataFrame) -> DataFrame:
        return df.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key))

    real = fixed(entities.select("kind", "entity").distinct())
    found = drawn(real.withColumn("attempt", F.lit(0)))
    while True:
        originals = real.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        found = fixed(found.withColumn("again", taken).join(originals, ["kind", "surrogate"], "left").withColumn("again", F.col("again") | F.col("real").isNotNull()))
        if found.where("again").isEmpty():
            return found.select("kind", "entity", "surrogate")
        attempt = F.col("attempt") + F.col("again").cast("int")
        found = drawn(found.select("kind", "entity", attempt.alias("attempt")))


def in_case_of(name: Column, surrogate: Column) -> Column:
    """The surrogate in capitals if the name is, else with a capital first letter."""
    return F.when(name == F.upper(name), F.upper(surrogate)).otherwise(F.initcap(surrogate))


def laid_out(match: Column, surrogates: Column) -> Column:
    """The surrogates in the format of the match."""
    first = F.get(surrogates, F.lit(0))

    def digit(state: Column, c: Column) -> Column:
        is_digit = c.rlike(r"^\d$")
        new = F.when(is_digit, F.substr(first, state["n"], F.lit(1))).otherwise(c)
        return F.struct((state["n"] + is_digit.cast("int")).alias("n"), F.concat(state["out"], new).alias("out"))

    numbers = F.aggregate(F.split(match, ""), F.struct(F.lit(1).alias("n"), F.lit("").alias("out")), digit, lambda s: s["out"])
    title = F.regexp_extract(match, f"^{TITLE}", 0)
    name = F.concat(title, F.array_join(F.zip_with(F.split(F.regexp_replace(match, f"^{TITLE}", ""), " "), surrogates, in_case_of), " "))
    return F.when(match.contains("@") | match.rlike(f"^{PATTERNS['ip']}$"), first).when(match.rlike(r"^\p{L}"), name).otherwise(numbers)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` with surrogates, and ``n_replaced`` of every row.

    The same ``key`` and documents give the same texts. Texts without personal
    data, null and empty ones included, come back as they are; repeated rows
    come back as often as they occur.
    """
    source = texts_of(docs, id_col, text_col)
    text = F.col("text")
    cuts = F.when(text.rlike(PATTERNS["name"]), pieces(text, f"{ANY}|{MENTION}")).otherwise(pieces(text, ANY))
    cuts = F.when(text.rlike(ANY), cuts)
    cuts = F.transform(cuts, lambda p, i: F.struct(i.alias("i"), p["gap"].alias("gap"), p["match"].alias("match")))
    first = fixed(source.withColumn("cuts", cuts).select(F.monotonically_increasing_id().alias("_row"), "doc_id", F.when(F.col("cuts").isNull(), text).alias("text"), "cuts"))
    parts = first.where("cuts is not null").select("_row", F.inline("cuts"))
    found = parts.where(F.col("match").isNotNull() & ~F.col("match").rlike(f"^{NAME}$")).select("_row", "match")
    matches = found.select("match").distinct().withColumn("entities", entities_in(F.col("match")))
    each = fixed(matches.select("match", F.posexplode("entities").alias("place", "e")).select("match", "place", "e.kind", "e.entity"))
    each = fixed(each.join(dictionary(each, key), ["kind", "entity"]))
    named = each.groupBy("match").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("s"))
    new = fixed(named.select("match", laid_out(F.col("match"), F.transform("s", lambda s: s["surrogate"])).alias("new")))
    size = new.agg(F.sum(F.octet_length("match") + F.octet_length("new") + 64)).first()[0] or 0
    new = F.broadcast(new) if size <= BROADCAST_BYTES else new

    # A name that is both a surname and a given name in a document counts as the surname.
    titled = found.where(F.col("match").rlike(r"^\p{L}") & ~F.col("match").contains("@")).distinct()
    names = titled.join(each, "match").groupBy("_row", "entity").agg(F.max(F.struct("kind", "surrogate"))["surrogate"].alias("surrogate"))
    names = names.withColumnRenamed("entity", "word")
    # What follows the last match has a key of its own, so such rows don't meet in one task.
    own = F.concat(F.lit("row "), F.col("_row").cast("string"))
    parts = parts.withColumns({"word": F.lower(F.coalesce("match", own)), "found": F.coalesce("match", own)})
    parts = parts.join(new.withColumnRenamed("match", "found"), "found", "left").join(names, ["_row", "word"], "left")
    put = F.coalesce("new", in_case_of(F.col("match"), F.col("surrogate")))
    piece = F.struct("i", F.concat("gap", F.coalesce(put, "match", F.lit(""))).alias("piece"))
    whole = parts.groupBy("_row").agg(F.array_sort(F.collect_list(piece)).alias("all"), F.count(put).alias("n"))
    whole = whole.select("_row", F.array_join(F.transform("all", lambda p: p["piece"]), "").alias("whole"), "n")
    joined = first.select("_row", "doc_id", "text").join(whole, "_row", "left")
    return joined.select("doc_id", F.coalesce("whole", "text").alias("text"), F.coalesce("n", F.lit(0)).alias("n_replaced"))
