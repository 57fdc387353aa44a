"""Personal data replaced by keyed surrogates of the same kind and format.

A surrogate is a keyed permutation of its original among all values of the same
pattern: digits become digits, vowels vowels and consonants consonants of the
same script, and case, length and punctuation stay. So the same person or number
gets the same surrogate in every document (coreference), and two different ones
never share one, without a table of what was seen. A value that would fall on a
reserved one is permuted on until it is free, which keeps the mapping one to one.
Known first names are permuted among names of their gender and script.

People are found by a title, a listed first name, a phrase such as "my name is", or an e-mail address or
international phone number right after the name. Other names in running text stay.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Letters that may stand for each other. Characters found in none of them stay.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
HEX_DIGITS = "0123456789abcdef"
# Common English, French, German, Spanish and Russian first names by script and gender; a surrogate comes from the same
# group. Names that are as often places or other words, such as Charlotte or Hope, are left out.
FIRST_NAMES = (
    "james john robert michael william david richard thomas daniel paul mark peter hans pierre carlos juan joseph charles"
    " christopher matthew anthony donald steven andrew kenneth joshua kevin brian george timothy ronald edward jason jeffrey ryan"
    " jacob gary nicholas eric jonathan stephen larry justin scott brandon benjamin samuel gregory alexander patrick frank raymond"
    " jack dennis jerry tyler aaron jose adam nathan henry zachary douglas kyle noah ethan jeremy walter keith roger terry sean"
    " gerald carl harold dylan arthur lawrence jesse bryan billy bruce gabriel joe logan alan albert willie elijah randy vincent"
    " liam oliver harry oscar leo luke simon martin philip ian graham stuart colin neil nigel trevor owen evan lucas jean michel"
    " andré philippe alain bernard jacques françois christophe laurent nicolas frédéric olivier sébastien julien thierry pascal"
    " éric stéphane gérard marcel guillaume antoine mathieu alexandre maxime hugo louis théo benoît étienne rené yves luc marc"
    " gilles claude didier bruno xavier émile klaus jürgen wolfgang dieter manfred uwe günter horst helmut gerhard heinz werner"
    " bernd rainer stefan andreas matthias jörg sven torsten karl heinrich friedrich otto fritz kurt lukas felix jonas maximilian"
    " tobias florian sebastian markus ralf holger jens kai lars niklas moritz johannes joachim ulrich antonio josé manuel francisco"
    " javier miguel ángel jesús pedro alejandro rafael fernando luis sergio pablo jorge alberto álvaro diego adrián raúl enrique"
    " ramón vicente andrés joaquín eduardo ricardo roberto iván rubén óscar mario gonzalo ignacio emilio esteban felipe gustavo"
    " hernán rodrigo tomás",
    "mary patricia jennifer linda elizabeth barbara susan jessica sarah karen anna maria julia claire sofia carmen emily lisa"
    " nancy betty sandra margaret ashley kimberly donna michelle carol amanda melissa deborah stephanie rebecca laura sharon"
    " cynthia kathleen amy angela shirley brenda emma pamela nicole helen samantha katherine christine debra rachel carolyn janet"
    " catherine heather diane olivia julie joyce ruth kelly lauren christina joan evelyn judith andrea hannah megan cheryl"
    " jacqueline martha madison teresa gloria sara janice kathryn ann isabella abigail sophia alice judy denise amber doris marilyn"
    " danielle beverly theresa diana natalie brittany kayla alexis lucy chloe ella mia zoe fiona gillian nora molly marie nathalie"
    " isabelle sylvie françoise monique anne sophie céline sandrine valérie véronique aurélie camille léa manon chloé inès juliette"
    " hélène élodie émilie brigitte chantal martine pauline mathilde amélie agnès odile simone yvette geneviève ursula monika petra"
    " sabine renate helga karin ingrid erika gisela claudia susanne gabriele birgit heike anja katrin silke ute katharina johanna"
    " lena lea hanna greta frieda annika anke bettina kerstin martina sigrid hildegard jana nadine franziska josefa isabel ana"
    " pilar francisca lucía paula marta elena cristina raquel beatriz silvia mónica irene nuria rocío natalia yolanda sonia"
    " margarita alicia inés gabriela valentina ximena fernanda daniela adriana",
    "иван пётр сергей алексей дмитрий андрей николай михаил владимир павел",
    "анна мария елена ольга наталья татьяна ирина светлана екатерина юлия",
)
# Titles that a name follows.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra Don Doña Господин Госпожа"

# Phrases that a person's name follows.
NAME_CUES = ("my name is", "name:", "signed by", "regards,", "sincerely,", "ich heiße", "mein name ist", "je m'appelle", "me llamo", "mi nombre es")
# Words that stand before an address or number like a name, but name no person.
OFFICES = "Billing Call Center Contact Customer Department Desk Email Help Info Mail Office Phone Press Sales Service Support Team Tel"
# What streets are called in English, French and Spanish, and how their names end in German.
STREETS_AFTER = "Street St Avenue Ave Road Rd Lane Ln Drive Dr Boulevard Blvd Court Ct Square Terrace"
STREETS_BEFORE = "rue avenue boulevard place chemin Rue Avenue Boulevard Calle Avenida Plaza Paseo"
STREET_ENDINGS = "straße strasse str weg platz gasse allee"

_WORD = r"[^\W\d_]+"
_CAPITALIZED = r"(?:(?=[A-ZÀ-ÖØ-ÞΑ-ΩА-ЯЁ])" + _WORD + r"(?:[-'’](?=[A-ZÀ-ÖØ-ÞΑ-ΩА-ЯЁ])" + _WORD + r")*)"


def _any_of(names: set[str]) -> str:
    """A pattern for any of the names, divided by their first letters so that most words fail at once."""
    rests: dict[str, list[str]] = {}
    for name in sorted(names):
        rests.setdefault(name[0], []).append(name[1:])
    return rf"(?=[{''.join(rests)}])(?:{'|'.join(f'{first}(?:{"|".join(rest)})' for first, rest in rests.items())})"


_KNOWN = _any_of({name.capitalize() for line in FIRST_NAMES for name in line.split()})
# Phone numbers without a country code, as written in North America, France, Germany or Britain, and Spain.
_NATIONAL = (
    r"\d{3}[ .-]\d{3}[ .-]\d{4}|0[1-9](?:[ .-]?\d{2}){4}|0[1-9]\d{1,3}[ /-](?:\d{5,8}|\d{2,4}(?:[ -]\d{2,4}){1,3})"
    r"|(?<!\d[ ,.-])[6-9]\d{2}(?:(?:[ -]\d{3}){2}|(?:[ -]\d{2}){3})(?![ ,.-]\d)"
)
_PERSON = rf"(?!(?:{'|'.join((TITLES + ' ' + OFFICES).split())})\b){_CAPITALIZED}(?:[ ][A-Z]\.)?[ ](?!(?:{'|'.join(OFFICES.split())})\b){_CAPITALIZED}"
_PARTICLES = "de la las los del des du le l"
_ENDING = rf"(?:{'|'.join(STREET_ENDINGS.split())})"
PATTERNS = {
    "login": r"\b[a-z][a-z0-9+]*://[^\s:/@]+:(?P<password>[^\s/@]+)@",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i:\b(?:token|secret|passw(?:or)?d|api[_ -]?key|access[_ -]?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<value>[\w/+.-]{8,})",
    # Keys that common services issue with a fixed beginning.
    "key": (
        r"\b(?:A[KS]IA(?P<cloud>[0-9A-Z]{16})|gh[opsru]_(?P<forge>[0-9A-Za-z]{36,})|xox[abprs]-(?P<chat>[\w-]{10,})"
        r"|[rs]k_live_(?P<payment>\w{16,})|AIza(?P<maps>[\w-]{35})|eyJ(?P<session>[\w-]{10,500}\.[\w-]{10,}\.[\w-]{10,}))(?![\w-])"
    ),
    "ipv6": r"(?<![\w:.])(?=[\w:]*\d)(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\w:])",
    "iban": r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d.])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4})(?!\d)",
    "ip": r"(?<![\d.])(?<!ersion )(?<!elease )(?<!\bv)(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": (
        r"(?<![\w+])(?P<country>\+\d{1,3}[ .-]?)?(?P<number>\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}"
        rf"|(?(country)\d{{2,4}}(?:[ .-]?\d{{2,4}}){{2,4}}|(?:{_NATIONAL})))(?!\d)"
    ),
    "address": (
        rf"(?<![\w.,-])\d{{1,5}}[a-zA-Z]?[ ](?:{_CAPITALIZED}[ ]){{1,3}}(?:{'|'.join(STREETS_AFTER.split())})\b"
        rf"|(?<![\w.,-])\d{{1,4}}(?:[ ](?:bis|ter))?,?[ ](?:{'|'.join(STREETS_BEFORE.split())})[ ](?:(?:{'|'.join(_PARTICLES.split())})[ '’])*{_CAPITALIZED}(?:[ ]{_CAPITALIZED})?"
        rf"|\b(?:{'|'.join(STREETS_BEFORE.split())})[ ](?:(?:{'|'.join(_PARTICLES.split())})[ ])*{_CAPITALIZED}(?:[ ]{_CAPITALIZED})?,?[ ]\d{{1,4}}\b"
        rf"|\b[A-ZÄÖÜ][a-zäöüß]+{_ENDING}\.?[ ]\d{{1,4}}[a-z]?\b"
    ),
    "name": rf"\b(?<!\bSt\. )(?<!\bSt )(?<!\bSaint )(?<!\bSankt )(?<!\bSan )(?:(?i:{'|'.join(NAME_CUES)})\s+(?P<cued>{_PERSON})|(?<![-'’])(?P<listed>{_PERSON})(?=[ ]?[,:(<]?[ ]?(?:[\w.+-]+@\w|\+\d))|(?:{'|'.join(TITLES.split())})\b\.?[ ]+(?P<titled>{_CAPITALIZED}(?:[ ]{_CAPITALIZED})?)|(?P<full>{_KNOWN}(?:-{_CAPITALIZED})?(?:[ ](?:{_KNOWN}|[A-Z]\.))?[ ]{_CAPITALIZED}))",
}
#: What is replaced of a match, where that is not all of it.
_PARTS = {"secret": ("value",), "phone": ("number",), "name": ("cued", "listed", "titled", "full"), "login": ("password",),
          "key": ("cloud", "forge", "chat", "payment", "maps", "session")}
_SMALL = 4096
_STREET_WORDS = {*STREETS_AFTER.split(), *STREETS_BEFORE.split(), *_PARTICLES.split(), "bis", "ter"}


class Surrogates:
    """Keyed one-to-one replacements."""

    def __init__(self, key: str) -> None:
        self._key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self._names = {name: line.split() for line in FIRST_NAMES for name in line.split()}

    def _number(self, label: str, value: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{label}/{value}".encode(), key=self._key, digest_size=32).digest())

    @lru_cache(maxsize=256)
    def _cycle(self, label: str, size: int) -> list[int]:
        """Every number below ``size`` with the next one of a keyed round trip through all of them."""
        order = sorted(range(size), key=lambda x: self._number(f"{label}/{size}", x))
        following = [0] * size
        for here, after in zip(order, order[1:] + order[:1], strict=True):
            following[here] = after
        return following

    def _permuted(self, label: str, value: int, size: int) -> int:
        """A keyed permutation of the numbers below ``size``: a Feistel network, walked until it is back in range."""
        if size <= _SMALL:
            return self._cycle(label, size)[value]
        half = (size.bit_length() + 1) // 2
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(6):
                left, right = right, left ^ (self._number(f"{label}/{size}/{turn}", right) & mask)
            value = left << half | right
            if value < size:
                return value

    def pattern(self, text: str, label: str, keep_last: bool = False, alphabets: tuple[str, ...] = ALPHABETS) -> str:
        """Another text of the same pattern. Upper and lower case of a text give the same, but for case."""
        places = []
        for i, char in enumerate(text[:-1] if keep_last and len(text) > 2 else text):
            folded = char.lower()
            if alphabet := next((a for a in alphabets if folded in a), None):
                places.append((i, alphabet, alphabet.index(folded), char != folded))
        value, size = 0, 1
        for _, alphabet, digit, _ in places:
            value, size = value * len(alphabet) + digit, size * len(alphabet)
        if size == 1:
            return text
        value, out = self._permuted(label, value, size), list(text)
        for i, alphabet, _, upper in reversed(places):
            value, digit = divmod(value, len(alphabet))
            out[i] = alphabet[digit].upper() if upper else alphabet[digit]
        return "".join(out)

    def digits(self, text: str, label: str) -> str:
        """Other digits in the same layout. The same number in another layout gets the same digits."""
        found = re.sub(r"\D", "", text)
        if label == "phone":
            # The first digit, and whether the second is 0, tell a country's numbers from others.
            rest = self.pattern(found[1:], label)
            while (rest[0] == "0") != (found[1] == "0"):
                rest = self.pattern(rest, label)
            new = iter(found[0] + rest)
        else:
            new = iter(self.pattern(found, label))
        return re.sub(r"\d", lambda _: next(new), text)

    def name(self, word: str) -> str:
        folded = word.lower()
        if line := self._names.get(folded):
            new = line[self._cycle(line[0], len(line))[line.index(folded)]]
        else:
            new = self.pattern(folded, "name", keep_last=True)  # endings tell the gender in many languages
            while new in self._names:
                new = self.pattern(new, "name", keep_last=True)
        return new.upper() if word.isupper() and len(word) > 1 else "".join(n.upper() if w.isupper() else n for w, n in zip(word, new)) + new[len(word) :]

    def street_word(self, word: str) -> str:
        """Another number or name of a street. What says that it is a street stays."""
        if word in _STREET_WORDS or len(word) == 1 and not word.isdigit():
            return word
        stem = re.sub(f"{_ENDING}$", "", word) or word
        new = self.pattern(stem, "street")
        while new in _STREET_WORDS or new != "0" and new[0] == "0" and stem[0] != "0":
            new = self.pattern(new, "street")
        return new + word[len(stem) :]

    def replacement(self, kind: str, text: str) -> str:
        if kind == "ip":
            number = self._permuted("ip", int.from_bytes(bytes(map(int, text.split(".")))), 1 << 32)
            return ".".join(map(str, number.to_bytes(4)))
        if kind == "ipv6":
            return self.pattern(text, kind, alphabets=(HEX_DIGITS,))
        if kind == "address":
            return re.sub(rf"\d+|{_WORD}", lambda m: self.street_word(m[0]), text)
        if kind == "email":
            local, _, domain = text.rpartition("@")
            host, _, top = domain.rpartition(".")
            return f"{self.pattern(local, 'email')}@{self.pattern(host, 'host')}.{top}"
        if kind in ("card", "phone", "ssn"):
            return self.digits(text, kind)
        if kind == "name":
            return re.sub(_WORD, lambda m: self.name(m[0]), text)
        if kind == "iban":
            return text[:2] + self.pattern(text[2:], kind)
        return self.pattern(text, kind, alphabets=(HEX_DIGITS,) if re.fullmatch("[0-9a-f]+", text) else ALPHABETS)


@lru_cache(maxsize=1)
def _finder() -> re.Pattern:
    parts = []
    for kind, pattern in PATTERNS.items():
        named = re.sub(r"\(\?P<(\w+)>", rf"(?P<{kind}_\1>", pattern)
        named = re.sub(r"\(\?P=(\w+)\)", rf"(?P={kind}_\1)", named)
        parts.append(f"(?P<{kind}>{re.sub(r'\(\?\((\w+)\)', rf'(?({kind}_\1)', named)})")
    return re.compile("|".join(parts))


#: Any text with personal data has one of these: a digit, an at sign, an assignment of a secret, a name's title or first part, or a phrase before one.
_HINT = re.compile(rf"[@\d]|[=:]|\b(?:{'|'.join(TITLES.split())}|{_KNOWN})\b|\b(?i:{'|'.join(NAME_CUES)})")


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything to replace, in order of the text, with later mentions of found surnames."""
    if not _HINT.search(text):
        return []
    found, surnames = [], set()
    for match in _finder().finditer(text):
        kind = match.lastgroup if match.lastgroup in PATTERNS else next(k for k in PATTERNS if match[k] is not None)
        part = next((f"{kind}_{p}" for p in _PARTS.get(kind, ()) if match[f"{kind}_{p}"]), kind)
        found.append((kind, *match.span(part)))
        if kind == "name":
            surnames |= {match[part], match[part].split(" ")[-1]}
    if surnames:
        taken = [(a, b) for _, a, b in found]
        for match in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(surnames)))})\b", text):
            if not any(a < match.end() and match.start() < b for a, b in taken):
                found.append(("name", *match.span()))
        found.sort(key=lambda x: x[1])
    return found


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with surrogates in ``text_col``.

    ``count_col`` adds the number of replaced places, or replaces a column of
    that name. Null and empty texts stay as they are.
    """
    docs = docs.drop(count_col) if count_col else docs

    def replace(batches):
        surrogates = Surrogates(key)
        for batch in batches:
            texts, counts = [], []
            for text in batch[text_col].to_pylist():
                parts, end = [], 0
                found = find_personal_data(text) if text else []
                for kind, a, b in found:
                    parts += [text[end:a], surrogates.replacement(kind, text[a:b])]
                    end = b
                texts.append("".join([*parts, text[end:]]) if found else text)
                counts.append(len(found))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {text_col: pa.array(texts, batch.schema.field(text_col).type)}
            yield pa.RecordBatch.from_pydict(columns | ({count_col: pa.array(counts, pa.int64())} if count_col else {}))

    return docs.mapInArrow(replace, (docs.withColumn(count_col, F.lit(0).cast("long")) if count_col else docs).schema)


def surrogate_conflicts(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Surrogates that stand for several originals, or that are the original of another one, over all of ``docs``.

    The first cannot happen with one key; the second can, by chance, and another key mends it.
    Returns ``kind, surrogate, n_originals``.
    """

    def pairs(batches):
        surrogates = Surrogates(key)
        for batch in batches:
            rows = {(k, t[a:b].lower()) for t in batch[0].to_pylist() if t for k, a, b in find_personal_data(t)}
            kinds, originals = [k for k, _ in rows], [x for _, x in rows]
            yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds, pa.string()), "original": pa.array(originals, pa.string()), "surrogate": pa.array([surrogates.replacement(*x) for x in rows], pa.string())})

    found = docs.select(text_col).mapInArrow(pairs, "kind string, original string, surrogate string").distinct()
    originals = found.select("kind", F.col("original").alias("surrogate"), F.lit(0).alias("made"))
    made = found.select("kind", "surrogate", F.lit(1).alias("made"))
    return (
        made.unionByName(originals).groupBy("kind", "surrogate")
        .agg(F.count("*").alias("n_originals"), F.max("made").alias("made"))
        .where("made = 1 and n_originals > 1").drop("made")
    )


def surrogate_key(spark: SparkSession) -> str:
    """The secret of ``spark.adtrail.surrogateKey``, or a new one for this run, so that nobody can turn surrogates back.

    Set it if the same people are to get the same surrogates in several runs.
    """
    return spark.conf.get("spark.adtrail.surrogateKey", None) or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many places were replaced."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark), count_col="n_replaced")
