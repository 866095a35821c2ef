"""Replace personal data by keyed surrogates of the same type and format.

Every distinct entity gets one surrogate wherever it occurs, so references to
the same person, card or address still match.  Surrogates follow from a secret
key; collision checks give another surrogate to any entity whose own is taken
by a second entity or equals a real one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

#: Titles before a name, by the gender that they show.
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "MRS", "MISS", "FRAU", "Señora", "Sra", "Госпожа", "Г-жа", "Κυρία", "Κα"),
    "male": ("Mr", "Sir", "Herr", "MR", "HERR", "Monsieur", "Señor", "Sr", "Господин", "Г-н", "Κύριος", "Κος"),
    "neutral": ("Dr", "Prof", "Доктор"),
}
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
#: A capitalised word, without the ending of its possessive form, or two or three Chinese characters.
_NAME = r"(?:\p{Lu}(?:(?!'s?(?!\p{L}))[\p{L}'-])+|\p{IsHan}{2,3})"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: What counts as an entity, with the words before it that give it away; the first match at a place wins.
PATTERNS = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    r"\bAKIA[A-Z0-9]{16}\b",
    r"\b(?:password|passwd|secret|token|api_key) ?[=:] ?[\"']?[^\s\"']{6,}+",
    r"\b[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){1,6} ?[A-Z0-9]{1,4}\b",
    r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
    r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    r"(?<![0-9])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    r"(?<![0-9+])\+[1-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{2,8}\)?){2,5}(?![0-9])",
    r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    rf"(?<!\p{{L}})(?:{_TITLE})\.? {_NAME}(?: {_NAME})?",
)
ENTITY = "|".join(PATTERNS)
_NUMBERS = ("card", "ssn", "phone")


def _parts(match: Column, name_kind: Column | None = None) -> Column:
    """A match as ``(before, entity, kind)`` parts: given name and surname apart, anything else in one.

    ``name_kind`` is the kind of a name that stands without a title, else NULL.
    """
    title = F.regexp_extract(match, rf"^(?:{_TITLE})\.? ", 0)
    full = F.split(F.substr(match, F.length(title) + 1), " ")
    gender = F.coalesce(*[
        F.when(F.regexp_replace(title, r"\.? $", "").isin(*titles), F.lit(g)) for g, titles in TITLES.items()
    ], F.lit("neutral"))

    def part(before: Column, entity: Column, kind: Column) -> Column:
        return F.struct(before.alias("before"), entity.alias("entity"), kind.alias("kind"))

    surname = F.lit("surname")
    named = F.when(
        F.size(full) > 1,
        F.array(part(title, F.get(full, 0), gender), part(F.lit(" "), F.get(full, 1), surname)),
    ).otherwise(F.array(part(title, F.get(full, 0), surname)))
    before = F.regexp_extract(match, r"^(?:password|passwd|secret|token|api_key) ?[=:] ?[\"']?", 0)
    entity = F.substr(match, F.length(before) + 1)
    shapes = {
        "email": "@", "iban": "^[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", "ip": r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$", "ipv6": "^[0-9A-Fa-f:]*:[0-9A-Fa-f:]*$",
        "card": "^([0-9]{4}[ -]?){3}[0-9]{4}$|^3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}$",
        "ssn": "^[0-9]{3}-[0-9]{2}-[0-9]{4}$", "phone": "^[+(0-9][0-9 ().-]+$",
    }
    kind = F.when(before == "", F.coalesce(F.lit(None) if name_kind is None else name_kind, *[F.when(match.rlike(p), F.lit(k)) for k, p in shapes.items()]))
    return F.when(title != "", named).otherwise(F.array(part(before, entity, F.coalesce(kind, F.lit("secret")))))


def _titled_names(matches: Column) -> Column:
    """The parts of all names after titles among the matches of a text."""
    titled = F.filter(matches, lambda m: m.rlike(rf"^(?:{_TITLE})\.? "))
    return F.flatten(F.transform(titled, lambda m: _parts(m)))


def _entity_or(names: Column) -> Column:
    """The pattern of entities, and of the given names (``a|b``) wherever they stand capitalised."""
    alone = F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?=\p{Lu}|\p{IsHan})(?iu:"), names, F.lit(r")(?!\p{L})"))
    return F.when(names == "", F.lit(ENTITY)).otherwise(alone)


def _one_kind(titled: Column, entity: Column, kind: Column) -> Column:
    """A name's kind in its text: ``given`` if it stands there before a surname, whatever the titles, else ``surname``."""
    given = F.exists(titled, lambda p: (F.lower(p["entity"]) == F.lower(entity)) & p["kind"].isin(*TITLES))
    return F.when(~kind.isin(*TITLES, "surname"), kind).when(given, "given").otherwise("surname")


def _identity(entity: Column, kind: Column) -> Column:
    """One spelling for all ways to write an entity: its digits, or lower case unless it is a secret."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return F.when(kind.isin(*_NUMBERS), digits).when(kind == "secret", entity).when(kind == "iban", F.replace(entity, F.lit(" "), F.lit(""))).otherwise(F.lower(entity))


def _digits(seed: Column, n: Column) -> Column:
    """``n`` decimal digits, at most 28, from a hexadecimal seed."""
    halves = [F.lpad(F.conv(F.substring(seed, 1 + 15 * i, 15), 16, 10), 19, "0") for i in range(2)]
    return F.substring(F.concat(*[F.substring(h, 6, 14) for h in halves]), F.lit(1), n)


def _check_digit(digits: Column) -> Column:
    """The last digit that makes a card number with these digits before it valid."""
    n = F.length(digits)
    doubled = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.substring(digits, i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 0, 2).otherwise(1),
    )
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return ((10 - total % 10) % 10).cast("string")


def _account(seed: Column, identity: Column) -> Column:
    """An account number of the same country and layout, with valid check digits."""
    country, rest = F.substring(identity, 1, 2), F.substr(identity, F.lit(5))

    def letter(c: Column, i: Column) -> Column:
        drawn = F.substring(seed, i + 1, F.lit(1))
        return F.when(c.rlike("[0-9]"), F.translate(drawn, "abcdef", "012345")).otherwise(F.translate(drawn, "0123456789abcdef", "ABCDEFGHIJKLMNOP"))

    new = F.array_join(F.transform(F.split(rest, ""), letter), "")
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)  # A is 10, B is 11, ...
    left = F.aggregate(F.split(F.concat(new, country, F.lit("00")), ""), F.lit(0), lambda r, c: (r * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97)
    return F.concat(country, F.lpad((98 - left).cast("string"), 2, "0"), new)


#: Consonants and vowels of invented names, and the endings that show their kind, by script.
SYLLABLES = {
    "Cyrillic": ("бвгдклмнпрстфхзж", "аеиоуаеиоуаеиоуа", {"female": "на", "male": "н", "neutral": "ли", "surname": "р"}),
    "Greek": ("βγδζθκλμνπρστφχξ", "αειουαειουαειουα", {"female": "να", "male": "νος", "neutral": "λι", "surname": "ρης"}),
    "Han": ("安白成大方高国海江林明宁平青山文", "春德东芳光华佳军兰丽美荣天新雪云", {"female": "", "male": "", "neutral": "", "surname": ""}),
    "Latin": ("bdfgklmnprstvzhj", "aeiouaeiouaeioua", {"female": "na", "male": "n", "neutral": "li", "surname": "r"}),
}


def _spoken(seed: Column, kind: Column, identity: Column, attempt: int) -> Column:
    """An invented name in the entity's script, with an ending that fits its gender.

    It has three syllables and one more for each further attempt, so that there are
    always more names than entities.
    """

    def word(script: str) -> Column:
        consonants, vowels, endings = SYLLABLES[script]
        letters_used = min((2 if script == "Han" else 6) + 2 * attempt, 64)
        letters = [
            F.translate(F.substring(seed, i + 1, 1), "0123456789abcdef", vowels if i % 2 else consonants)
            for i in range(letters_used)
        ]
        return F.initcap(F.concat(*letters, F.coalesce(*[F.when(kind == k, F.lit(e)) for k, e in endings.items()])))

    return F.coalesce(*[F.when(identity.rlike(rf"\p{{Is{script}}}"), word(script)) for script in SYLLABLES], word("Latin"))


def _surrogate(key: str, kind: Column, identity: Column, attempt: int) -> Column:
    """An entity's surrogate, in the spelling that :func:`_identity` gives (names keep their capital)."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, identity, F.lit(str(attempt))), 256)
    seed = F.sha2(F.concat(F.lit(key), inner), 256)
    n = F.length(identity)
    card = F.concat(F.substring(identity, 1, 1), _digits(seed, n - 2))
    country = F.substring(identity, F.lit(1), F.greatest(n - 10, F.lit(0)))
    octets = [(F.conv(F.substring(seed, 1 + 4 * i, 4), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(4)]
    access = F.concat(F.lit("AKIA"), F.upper(F.substring(seed, 1, 16)))
    return (
        F.when(kind == "email", F.concat(F.lit("user."), F.substring(seed, 1, 12), F.lit("@example.org")))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "ipv6", F.concat_ws(":", F.lit("2001:db8"), *[F.substring(seed, 1 + 4 * i, 4) for i in range(6)]))
        .when(kind == "iban", _account(seed, identity))
        .when(kind == "card", F.concat(card, _check_digit(card)))
        .when(kind == "phone", F.concat(country, _digits(seed, n - F.length(country))))
        .when(kind == "ssn", _digits(seed, n))
        .when(kind == "secret", F.when(identity.rlike("^AKIA[A-Z0-9]{16}$"), access).otherwise(F.rpad(seed, n, seed)))
        .otherwise(_spoken(seed, kind, identity, attempt))
    )


def _in_format(entity: Column, kind: Column, plain: Column) -> Column:
    """Write a surrogate the way its entity was written: same separators, same capitals."""
    fours = F.trim(F.regexp_replace(plain, "(.{4})", "$1 "))

    def digit(c: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(c.rlike("[0-9]"), F.substring(plain, nth, F.lit(1))).otherwise(c)

    marked = F.array_join(F.transform(F.split(entity, ""), digit), "")
    shouted = kind.isin("given", "surname") & (F.length(entity) > 1) & (entity == F.upper(entity))
    return F.when(kind.isin(*_NUMBERS), marked).when((kind == "iban") & entity.contains(" "), fours).when(shouted, F.upper(plain)).otherwise(plain)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``(kind, identity)``, no two alike in a kind and none a real entity.

    An entity whose surrogate is real, or taken by another, tries again with the
    next attempt number; of several that ask for one surrogate the smallest
    identity gets it.  ``entities`` may have a column ``gender``, NULL where the title
    shows none; a given name takes the gender that it has more often.
    """
    spark = entities.sparkSession
    if "gender" not in entities.columns:
        entities = entities.withColumn("gender", F.lit(None).cast("string"))
    more_women = F.count_if(F.col("gender") == "female") - F.count_if(F.col("gender") == "male")
    real = entities.groupBy("kind", "identity").agg(more_women.alias("more_women"))
    gender = F.when(F.col("more_women") > 0, "female").when(F.col("more_women") < 0, "male").otherwise("neutral")
    form = F.when(F.col("kind") == "given", gender).otherwise(F.col("kind")).alias("form")
    real = stored(spark, real.select("kind", "identity", form), "entities")
    taken, todo, attempt = None, real, 0
    while True:
        tried = todo.withColumn("surrogate", _surrogate(key, F.col("form"), F.col("identity"), attempt))
        mark = F.lower("surrogate").alias("mark")
        used = real.select("kind", F.lower("identity").alias("mark"))
        if taken is not None:
            used = used.unionAll(taken.select("kind", mark))
        free = tried.groupBy("kind", mark).agg(F.min("identity").alias("identity")).join(used, ["kind", "mark"], "left_anti")
        free = free.select("kind", "identity", F.lit(True).alias("free"))
        tried = stored(spark, tried.join(free, ["kind", "identity"], "left"), "surrogates")
        good = tried.where("free").drop("free")
        taken = good if taken is None else taken.unionAll(good)
        todo = tried.where("free IS NULL").drop("free", "surrogate")
        if todo.isEmpty():
            return taken.drop("form")
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Documents with every detected entity replaced by its surrogate.

    Detected are e-mail and IP addresses, card, account (IBAN), social security and
    phone numbers, access keys, passwords and tokens after their name, and names
    after a title, with every other capitalised mention of them in the same text.
    All columns of ``docs`` stay, whatever their names; ``n_entities`` is added,
    replacing a column so named.  An empty table stays empty.  NULL text stays NULL and has none.  Rows equal in
    ``doc_id`` and text are rewritten alike.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_entities")
    doc = ["doc_id", "text_id"]
    found = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").where(F.col("text").rlike(ENTITY)).distinct()
    found = found.withColumn("matches", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    found = found.withColumn("titled", _titled_names(F.col("matches")))
    found = found.withColumn("names", F.array_join(F.array_distinct(F.transform("titled", lambda p: F.lower(p["entity"]))), "|"))
    everywhere = F.regexp_extract_all("text", _entity_or(F.col("names")), F.lit(0))
    matches = F.when(F.col("names") == "", F.col("matches")).otherwise(everywhere)
    found = found.select(*doc, "names", "titled", F.posexplode(matches).alias("place", "match"))
    same_name = F.filter("titled", lambda p: F.lower(p["entity"]) == F.lower(F.col("match")))
    parts = _parts(F.col("match"), F.get(same_name, 0)["kind"])
    found = found.select(*doc, "names", "titled", "place", F.posexplode(parts).alias("part", "p"))
    found = found.select(
        *doc, "names", "place", "part", "p.before", "p.entity",
        _one_kind(F.col("titled"), F.col("p.entity"), F.col("p.kind")).alias("kind"),
        F.when(F.col("p.kind").isin("female", "male"), F.col("p.kind")).alias("gender"),
    )
    found = stored(spark, found.withColumn("identity", _identity(F.col("entity"), F.col("kind"))), "mentions")
    named = found.join(assign_surrogates(found, key), ["kind", "identity"])
    written = F.concat("before", _in_format(F.col("entity"), F.col("kind"), F.col("surrogate"))).alias("new")
    written = named.select(*doc, "names", "place", "part", written)
    whole = written.groupBy(*doc, "names", "place").agg(F.array_sort(F.collect_list(F.struct("part", "new"))).alias("parts"))
    whole = whole.select(*doc, "names", "place", F.array_join("parts.new", "").alias("new"))
    new = whole.groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id")).agg(
        F.array_sort(F.collect_list(F.struct("place", "new"))).alias("_new"), F.max("names").alias("_names")
    )
    rows = docs.select(F.struct("*").alias("doc"))  # so that no column of the table meets a helper's name
    same = F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("doc.text") == F.col("_text_id"))
    between = F.split("doc.text", _entity_or(F.col("_names")), -1)
    text = F.array_join(F.zip_with(between, "_new.new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    text = F.when(F.col("_new").isNull(), F.col("doc.text")).otherwise(text)
    return rows.join(new, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns],
        F.coalesce(F.size("_new"), F.lit(0)).cast("long").alias("n_entities"),
    )
