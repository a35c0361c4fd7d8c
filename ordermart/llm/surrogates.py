"""Personal data replaced by keyed surrogates of the same type, format, script and gender."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.tables import read_table, stored

#: The session setting that holds the key.  Whoever knows it can repeat the replacement, not undo it.
KEY_SETTING = "spark.ordermart.surrogateKey"
DEFAULT_KEY = "surrogates"

#: Titles that go before a person's name, by gender; "x" says nothing about it.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Mlle", "Lady", "Госпожа", "госпожа"),
    "m": ("Mr", "Herr", "Señor", "Sr", "Monsieur", "Sir", "Господин", "господин"),
    "x": ("Dr", "Prof", "Professor", "Доктор", "доктор"),
}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
#: First names that show a person without a title when another name follows, by gender.
KNOWN_NAMES = {
    "f": (
        "Alice Amelia Amy Ana Andrea Angela Anna Anne Barbara Carmen Carol Catherine Charlotte Chiara Christine Claire Clara Claudia "
        "Diana Elena Elizabeth Emily Emma Eva Fatima Florence Giulia Hannah Helen Ines Irene Isabel Jane Jennifer Jessica Julia Karen "
        "Katharina Laura Lena Linda Lisa Lucia Margaret Maria María Marie Mary Michelle Monika Nancy Nina Nora Olga Olivia Patricia "
        "Petra Rachel Rebecca Sabine Sandra Sara Sarah Sofia Sophie Susan Teresa Ursula Анна Вера Екатерина Елена Ирина Мария Наталья "
        "Нина Ольга Светлана Татьяна"
    ).split(),
    "m": (
        "Adam Ahmed Alexander Andrew Anthony Antonio Benjamin Carlos Charles Christian Christopher Daniel David Diego Edward Felix "
        "Francisco François Frank George Giovanni Hans Henry Hugo Jack Jacques James Jan Javier Jean John Jonas José Joseph Juan Jürgen "
        "Karl Kevin Klaus Lucas Luis Manuel Marco Martin Matthew Max Michael Michel Miguel Mohammed Nicolas Oliver Oscar Pablo Patrick "
        "Paul Pedro Peter Philip Pierre Richard Robert Ronald Samuel Stefan Steven Thomas Victor Walter William Wolfgang Александр "
        "Алексей Андрей Антон Борис Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей"
    ).split(),
}
KNOWN_GENDER = {name.lower(): gender for gender, names in KNOWN_NAMES.items() for name in names}
#: Lower-case words that begin or join surnames.
PARTICLES = "af al av bin da de del della den der di dos du el ibn la las le los ten ter van von zu zur".split()
#: First names and syllables of surnames, by script and gender.
FIRST_NAMES = {
    ("latin", "f"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("latin", "m"): ("Adam", "David", "Felix", "Hugo", "Lucas", "Martin", "Oscar", "Victor"),
    ("latin", "x"): ("Alex", "Chris", "Jamie", "Kim", "Noa", "Robin", "Sam", "Sascha"),
    ("cyrillic", "f"): ("Анна", "Вера", "Ирина", "Мария", "Нина", "Ольга"),
    ("cyrillic", "m"): ("Антон", "Борис", "Иван", "Марк", "Олег", "Павел"),
    ("cyrillic", "x"): ("Валя", "Женя", "Саша", "Шура"),
}
SYLLABLES = {
    "latin": ("ba", "den", "fel", "gor", "hal", "ker", "lin", "mar", "nel", "os", "per", "ran", "sel", "tor", "ver", "win"),
    "cyrillic": ("ба", "ван", "гор", "дел", "зин", "кор", "лин", "мар", "нов", "пет", "рин", "сел", "тов", "фед", "чер", "шин"),
}
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}
#: The kinds of a person's name parts.  Each part has a surrogate of its own, so short forms match full names.
NAME_KINDS = ("first_name", "surname", "initial")
#: After so many taken surrogates an entity gets a longer one.
SAME_LENGTH_TRIES = 8

PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<!\w)[0-9a-fA-F]{32,}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "card": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w.])\+?\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?!\w)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: Texts without a digit or an at sign hold nothing that ``ENTITY`` finds.
HINT = re.compile(r"[0-9@]")


def any_of(words: Iterable[str]) -> str:
    """A pattern of all words that looks at each first letter once."""
    rest: dict[str, list[str]] = {}
    for word in words:
        rest.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(ends)})" for first, ends in rest.items()) + ")"


WORD = re.compile(r"[^\W\d_]+")
SPACE = "[ \u00a0]"
#: What follows an initial: perhaps more of them, then a name.
INITIALS = re.compile(rf"(?:\.{SPACE}?[^\W\d_])*\.{SPACE}?([^\W\d_]{{2,}})")
PART = rf"(?:(?:{'|'.join(PARTICLES)}){SPACE})*(?=[^\W\d_a-zà-ÿа-я])(?:(?:[^\W\d_]\.)+(?={SPACE})|[^\W\d_]+(?:[-'’][^\W\d_]+)*)"
#: One or more titles and all capitalised words after them, or a known first name and those after it.
PERSON = re.compile(
    rf"(?<!\w)(?=[^\W\d_a-zà-ÿа-вж-я])(?:(?P<titles>(?:{any_of(GENDER)}\.?(?:{SPACE}|\n))+)(?P<titled>{PART}(?:{SPACE}{PART})*)"
    rf"|(?P<known>(?={any_of(n for names in KNOWN_NAMES.values() for n in names)}(?:-|{SPACE})){PART}(?:{SPACE}{PART})+))"
)


def script(text: str) -> str:
    """The script of the first letter that has one of ``LETTERS``; Latin otherwise."""
    for c in text:
        if "Ѐ" <= c <= "ӿ":
            return "cyrillic"
        if "Ͱ" <= c <= "Ͽ":
            return "greek"
    return "latin"


def entity_of(kind: str, mention: str) -> str:
    """What all mentions of one entity have in common: no case, and for numbers only the digits."""
    if kind in ("card", "phone", "national_id"):
        return re.sub(r"\D", "", mention)
    return re.sub(" ", "", mention).lower() if kind == "iban" else mention.lower()


class Draw:
    """An endless row of numbers that a key and an entity determine."""

    def __init__(self, key: str, *of: object):
        self.seed, self.block, self.left = repr((key, *of)).encode("utf-8", "replace"), 0, b""

    def below(self, n: int) -> int:
        if len(self.left) < 4:
            self.left = hashlib.blake2b(self.seed + b"/%d" % self.block).digest()
            self.block += 1
        value, self.left = int.from_bytes(self.left[:4], "big"), self.left[4:]
        return value % n


def luhn_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(key: str, kind: str, entity: str, attempt: int) -> str:
    """The replacement of an entity, in the same form as :func:`entity_of` gives."""
    draw = Draw(key, kind, entity, attempt)
    extra = max(0, attempt - SAME_LENGTH_TRIES)
    if kind == "ip":
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind in NAME_KINDS:
        gender, _, name = entity.rpartition(" ")
        kind_of = "cyrillic" if script(name) == "cyrillic" else "latin"
        if kind == "initial":
            return LETTERS[kind_of][draw.below(len(LETTERS[kind_of]))]
        syllables, start = SYLLABLES[kind_of], ""
        if kind == "first_name":
            first = FIRST_NAMES[kind_of, gender]
            start = f"{gender} {first[draw.below(len(first))].lower()}"
        return start + "".join(syllables[draw.below(len(syllables))] for _ in range(attempt + (0 if start else 3)))
    kept = entity.rfind(".") if kind == "email" else 2 if kind == "iban" else 0
    out = []
    for k, c in enumerate(entity):
        fixed = k >= kept if kind == "email" else k < kept
        if fixed or not c.isalnum():
            out.append(c)
        elif c.isdigit():
            out.append(str(draw.below(10)))
        else:
            letters = LETTERS["latin"][:6] if kind == "secret" else LETTERS[script(c)]
            out.append(letters[draw.below(len(letters))])
    out[:0] = [str(draw.below(10)) for _ in range(extra)]
    if kind == "card" and luhn_digit(entity[:-1]) == entity[-1]:
        out[-1] = luhn_digit("".join(out[:-1]))
    return "".join(out)


def dressed(kind: str, mention: str, core: str) -> str:
    """A surrogate written the way ``mention`` is: its separators and case."""
    if kind == "ip":
        return core
    if kind in NAME_KINDS:
        new = core.rpartition(" ")[2][: 1 if len(mention) == 1 else None]
        return new.upper() if mention.isupper() and len(mention) > 1 else new.title()
    marks = sum(c.isalnum() for c in mention)
    letters = [c for c in core if c.isalnum()]
    if marks != len(letters):
        return core.upper() if mention.isupper() else core
    fresh = iter(letters)
    return "".join((c2.upper() if c.isupper() else c2) if c.isalnum() and (c2 := next(fresh)) else c for c in mention)


def people(text: str) -> dict[str, tuple[str, str]]:
    """(kind, entity) of each name part, in lower case, of the people whom a title or a known first name shows."""
    first: dict[str, str | None] = {}
    last: dict[str, str | None] = {}
    alone: dict[str, str | None] = {}
    for m in PERSON.finditer(text):
        gender = next((g for t in WORD.findall(m["titles"] or "") if (g := GENDER[t]) != "x"), None)
        parts = re.split(SPACE, m["titled"] or m["known"])
        surname = next((k for k, part in enumerate(parts) if part in PARTICLES), len(parts) - 1)
        for k, part in enumerate(parts):
            into = first if k < surname else alone if len(parts) == 1 else last
            for word in WORD.findall(part) if part not in PARTICLES else ():
                into[word.lower()] = into.get(word.lower()) or gender
    for word, gender in alone.items():
        into = first if word in first and word not in last else last
        into[word] = into.get(word) or gender
    names = {w: ("first_name", f"{g or KNOWN_GENDER.get(w, 'x')} {w}") for w, g in first.items() if len(w) > 1}
    return names | {w: ("surname", w) for w in last if len(w) > 1}


def mentions(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, entity) of all places to replace, in order.

    The name parts of a person are replaced wherever the text has them with a capital, with or without a title.
    """
    if not text:
        return []
    found = [(*m.span(), m.lastgroup, entity_of(m.lastgroup, m[0])) for m in ENTITY.finditer(text)] if HINT.search(text) else []
    if names := people(text):
        starts = [start for start, *_ in found]
        initials = {w[0]: name for w, name in reversed(names.items()) if name[0] == "first_name"}
        for m in WORD.finditer(text):
            word, (start, end) = m[0].lower(), m.span()
            if m[0][0].islower():
                continue
            name = names.get(word)
            if len(word) == 1 and (after := INITIALS.match(text, end)) and after[1].lower() in names:
                name = initials.get(word, ("initial", word))
            before = bisect_right(starts, start)
            if name and (not before or found[before - 1][1] <= start):
                found.append((start, end, *name))
        found.sort()
    return found


def found_entities(docs: DataFrame) -> DataFrame:
    """(doc_id, kind, entity): the distinct entities of each document."""
    kind = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("entity", T.StringType())]))

    @F.pandas_udf(kind)
    def entities(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": k, "entity": e} for k, e in sorted({m[2:] for m in mentions(t) if m[2] != "initial"})] for t in texts]
        )

    return docs.select("doc_id", entities("text").alias("found")).select("doc_id", F.inline("found"))


def settled_attempts(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, attempt) of the entities whose first surrogate is taken.

    A surrogate is taken when it is an entity of the documents itself or that of another entity; then the
    entity draws again.  Rounds end when all surrogates differ.
    """

    @F.pandas_udf(T.StringType())
    def drawn(kinds: pd.Series, names: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, e, a) for k, e, a in zip(kinds, names, attempts, strict=True)], dtype=object)

    real = stored(entities.select("kind", "entity").distinct(), "entities")
    now = stored(real.withColumn("attempt", F.lit(0)).withColumn("new", drawn("kind", "entity", F.lit(0))), "surrogates")
    while True:
        owner = now.groupBy("kind", "new").agg(F.min(F.struct("attempt", "entity")).alias("owner"), F.count("*").alias("n"))
        clashes = owner.where("n > 1").join(now, ["kind", "new"]).where(F.col("entity") != F.col("owner.entity"))
        own = now.join(real.select("kind", F.col("entity").alias("new")), ["kind", "new"], "left_semi")
        again = stored(clashes.select("kind", "entity").union(own.select("kind", "entity")).distinct(), "taken")
        if again.isEmpty():
            return now.where("attempt > 0").select("kind", "entity", "attempt")
        raised = now.join(again, ["kind", "entity"], "left_semi").withColumn("attempt", F.col("attempt") + 1)
        raised = raised.withColumn("new", drawn("kind", "entity", "attempt")).select(*now.columns)
        now = stored(now.join(again, ["kind", "entity"], "left_anti").select(*now.columns).union(raised), "surrogates")


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of places.

    An entity has the same surrogate wherever it stands, in any case or number format, and no two have the
    same one; none is a real entity of the documents.  People are found by a title or a common first name
    before their name, and each part of the name counts as an entity and a place: "Frau Clara Keller", "Dr. Keller" and a
    plain "Keller" in the same text get the same surname.  Capitalised words right after a name count as parts of
    it.  People whom a text names only without a title and by a rare first name are not found.  Null texts stay null.  Other columns stay; one that
    is already named ``n_replaced`` is replaced.

    Surrogates are computed from the key where they are needed.  Only entities that had to draw again
    are looked up, so documents join a table with few rows.
    """
    secret = key or docs.sparkSession.conf.get(KEY_SETTING, DEFAULT_KEY)
    found = stored(found_entities(docs), "personal-data")
    again = found.join(settled_attempts(found, secret), ["kind", "entity"])
    listed = again.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.collect_set(F.concat_ws("\t", "attempt", "kind", "entity")).alias("redrawn")
    )
    result = T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.IntegerType())])

    @F.pandas_udf(result)
    def replaced(texts: pd.Series, redrawn: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lines in zip(texts, redrawn, strict=True):
            attempts = {} if lines is None else {tuple(x.split("\t")[1:]): int(x.split("\t")[0]) for x in lines}
            parts, at, n = [], 0, 0
            for start, end, kind, entity in mentions(text):
                new = surrogate(secret, kind, entity, attempts.get((kind, entity), 0))
                parts += [text[at:start], dressed(kind, text[start:end], new)]
                at, n = end, n + 1
            rows.append(("".join([*parts, text[at:]]) if n else text, n))
        return pd.DataFrame(rows, columns=["text", "n"])

    joined = docs.drop("n_replaced").join(listed, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
    new = joined.withColumn("new", replaced("text", "redrawn"))
    columns = [F.col("new.text").alias("text") if c == "text" else F.col(c) for c in docs.drop("n_replaced").columns]
    return new.select(*columns, F.col("new.n").alias("n_replaced"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data."""
    return replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
